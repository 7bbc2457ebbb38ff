"""Event thresholds and model hyperparameters, with defaults that a TOML file can override."""

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for detecting driving events. A value equal to a threshold does not trigger an event."""

    hard_brake_g: float = 3.0
    harsh_accel_ms2: float = 2.5
    high_vibration_g: float = 2.0
    high_speed_kmh: float = 100.0
    idle_speed_kmh: float = 5.0


@dataclass(frozen=True)
class Ensemble:
    """Tree ensemble hyperparameters. Split candidates are taken from `levels` quantiles of each feature."""

    trees: int
    depth: int
    levels: int
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= 30 or not 2 <= self.levels <= 1024:
            raise ValueError(
                f"{self} needs at least one tree, a depth of 1 to 30 and 2 to 1024 levels."
            )


@dataclass(frozen=True)
class Settings:
    """All configuration that affects a job's result."""

    thresholds: Thresholds = Thresholds()
    archetype: Ensemble = Ensemble(trees=100, depth=10, levels=32)
    road_surface: Ensemble = Ensemble(trees=80, depth=3, levels=64)
    driving_style: Ensemble = Ensemble(trees=100, depth=8, levels=64)
    seed: int = 42
    holdout_share: float = 0.2
    # If positive, train on a deterministic sample of about this many labeled rows instead of all of them.
    training_rows: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.holdout_share < 1:
            raise ValueError(
                f"holdout_share must be at least 0 and below 1, not {self.holdout_share}."
            )

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Read settings from a local file. Missing keys keep their defaults; unknown keys raise `ValueError`."""
        return _apply_overrides(
            cls(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )


def _apply_overrides(defaults: Any, overrides: dict[str, Any]) -> Any:
    unknown_keys = overrides.keys() - {field.name for field in fields(defaults)}
    if unknown_keys:
        raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
    return replace(
        defaults,
        **{
            name: _validate_setting(name, value, getattr(defaults, name))
            for name, value in overrides.items()
        },
    )


def _validate_setting(name: str, value: Any, default: Any) -> Any:
    if is_dataclass(default):
        if not isinstance(value, dict):
            raise ValueError(f"The setting {name} must be a table.")
        return _apply_overrides(default, value)
    if type(value) not in (int, type(default)):
        raise ValueError(
            f"The setting {name} must be of type {type(default).__name__}, not {value!r}."
        )
    return type(default)(value)
