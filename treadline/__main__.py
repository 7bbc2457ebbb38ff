"""CLI entry point for `python -m treadline` and `spark-submit`."""

import sys

from treadline.cli import main

if __name__ == "__main__":
    sys.exit(main())
