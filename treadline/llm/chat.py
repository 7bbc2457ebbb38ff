"""Format conversations as training examples using a black-box chat template.

A template is any function from turns to text. It is called on successive prefixes of a conversation: a turn's span is
the output it appends, and its text span is the region that changes when only its text is replaced. If an output does
not start with the previous one, the template has rewritten history, e.g. by dropping earlier reasoning. The text so
far is then emitted as a separate example, so each turn is trained on exactly once, in its original context.
"""

import bisect
import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    floor,
    lag,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treadline.llm.relations import salted_join, store
from treadline.llm.tasks import Batches, map_batches

TURNS_PER_PART = 256

_PART_CHARS = 1 << 20
_BATCH_ROWS = 64
_SPAN_TYPE = "struct<role: string, start: int, end: int, text_start: int, text_end: int, trained: boolean>"
_EXAMPLE_SCHEMA = f"part long, piece int, is_whole boolean, text string, turns array<{_SPAN_TYPE}>, rewrites_history boolean"
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

Record = dict[str, Any]


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class DelimitedTemplate:
    """Chat template that wraps each turn in delimiters and backslash-escapes any delimiter in a role or text."""

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __call__(self, turns: Sequence[Turn]) -> str:
        rendered = (
            self.opening + self.escape(role) + self.separator + self.escape(text)
            for role, text in turns
        )
        return "".join(f"{turn}{self.closing}\n" for turn in rendered)

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for delimiter in (self.opening, self.separator, self.closing):
            text = text.replace(delimiter, f"{delimiter[0]}\\{delimiter[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text back into turns."""
        pattern = "(.*?)".join(
            map(re.escape, (self.opening, self.separator, self.closing))
        )
        return [
            Turn(*map(self.unescape, groups))
            for groups in re.findall(pattern, formatted, re.DOTALL)
        ]


def _common_prefix_length(left: str, right: str) -> int:
    if right.startswith(left):
        return len(left)
    return bisect.bisect(
        range(len(left)), False, key=lambda i: not right.startswith(left[: i + 1])
    )


def render_with_spans(
    template: Template,
    context: list[Turn],
    turns: list[Turn],
    trained_roles: Sequence[str],
) -> Iterator[Record]:
    """Yield the text and spans that `turns` add to `context`, starting a new example whenever history is rewritten."""
    history = list(context)
    spans = []
    history_rewritten = False
    prev_rendered = template(history) if history else ""
    base_offset = len(prev_rendered)
    for turn in turns:
        rendered = template([*history, turn])
        probe_a, probe_b = (
            template([*history, Turn(turn.role, placeholder)]) for placeholder in "ab"
        )
        start = _common_prefix_length(prev_rendered, rendered)
        if start < len(prev_rendered):
            if spans:
                yield {
                    "text": prev_rendered[base_offset:],
                    "turns": spans,
                    "rewrites_history": True,
                }
            spans, base_offset, history_rewritten = [], 0, True
        added, probe_a, probe_b = rendered[start:], probe_a[start:], probe_b[start:]
        prefix_len = min(
            _common_prefix_length(probe_a, probe_b),
            _common_prefix_length(probe_a, added),
        )
        reversed_tail, probe_a, probe_b = (
            text[prefix_len:][::-1] for text in (added, probe_a, probe_b)
        )
        suffix_len = min(
            _common_prefix_length(probe_a, probe_b),
            _common_prefix_length(probe_a, reversed_tail),
        )
        offsets = {
            "start": start,
            "end": len(rendered),
            "text_start": start + prefix_len,
            "text_end": len(rendered) - suffix_len,
        }
        offsets = {name: position - base_offset for name, position in offsets.items()}
        spans.append(
            {"role": turn.role, **offsets, "trained": turn.role in trained_roles}
        )
        history.append(turn)
        prev_rendered = rendered
    yield {
        "text": prev_rendered[base_offset:],
        "turns": spans,
        "rewrites_history": history_rewritten,
    }


def _map_records(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[Record]],
    columns_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through `func`. The output schema is `conv_id` followed by `columns_ddl`."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Batches:
        records = func(record for batch in batches for record in batch.to_pylist())
        for chunk in itertools.batched(records, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(df, map_partition, schema)


def _get_context_turns(turns: DataFrame) -> DataFrame:
    """Return each part's context in multi-part conversations: the conversation's first turn and the preceding turn.

    The first part has an empty context.
    """
    keyed = turns.withColumn("conversation", struct("conv_id"))
    split_flags = keyed.groupBy("conversation").agg(
        (F.min("part") < F.max("part")).alias("is_split")
    )
    split_conversations = store(split_flags.where("is_split").select("conversation"))
    parts = salted_join(
        keyed, split_conversations, ["conversation"], "part", "left_semi"
    ).groupBy("conv_id", "part")
    boundary_turns = parts.agg(
        F.min("message").alias("first"), F.max("message").alias("last")
    )
    window = Window.partitionBy("conv_id").orderBy("part")
    prev_turn = lag("last").over(window)
    context = when(
        prev_turn.isNotNull(),
        array_distinct(array(F.first("first").over(window), prev_turn)),
    )
    return boundary_turns.select(
        "conv_id", "part", context.otherwise(array()).alias("context")
    )


def _format_part(
    records: Iterator[Record],
    template: Template,
    trained_roles: Sequence[str],
    turns_per_part: int,
) -> Iterator[Record]:
    context = []
    turns = []
    n_chars = 0
    is_whole = True
    for record in records:
        if record["message"] is None:
            context = [Turn(turn["role"], turn["text"]) for turn in record["context"]]
            is_whole = False
            continue
        if len(turns) == turns_per_part or n_chars > _PART_CHARS:
            for example in render_with_spans(template, context, turns, trained_roles):
                yield {**example, "is_whole": False}
            first_turn, *later_turns = context + turns
            context = [first_turn, *later_turns[-1:]]
            turns = []
            n_chars = 0
            is_whole = False
        turns.append(Turn(record["message"]["role"], record["message"]["text"]))
        n_chars += len(turns[-1].text)
    for example in render_with_spans(template, context, turns, trained_roles):
        yield {**example, "is_whole": is_whole and not example["rewrites_history"]}


def format_conversations(
    turns: DataFrame,
    template: Template = DelimitedTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training examples with span offsets in code points.

    The loss mask covers `text_start` to `text_end` of each `trained` turn. A conversation yields one row with
    `is_whole` set, unless it is very long or its template rewrites history (`rewrites_history`). Its rows are then
    ordered by `part` and `piece`. Parts of `turns_per_part` turns are rendered in separate tasks, using the
    conversation's first turn and the preceding turn as context. Concatenating the parts reproduces the full text for
    any template that needs no other context.

    Null roles and texts are treated as empty strings, and a null id is treated as a regular conversation. Null turn
    numbers sort first, ties are broken by role and text, and duplicate rows are kept. Other columns are ignored.
    """

    def format_partition(records: Iterator[Record]) -> Iterator[Record]:
        for (conv_id, part), group in itertools.groupby(
            records, itemgetter("conv_id", "part")
        ):
            for piece, example in enumerate(
                _format_part(group, template, trained_roles, turns_per_part)
            ):
                yield {"conv_id": conv_id, "part": part, "piece": piece, **example}

    part = coalesce(floor(col("turn") / turns_per_part), lit(-1 << 63)).alias("part")
    message = struct(
        "turn",
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in Turn._fields
        ),
    )
    messages = turns.select("conv_id", part, message.alias("message"))
    with_context_df = messages.unionByName(
        _get_context_turns(messages), allowMissingColumns=True
    )
    sorted_df = with_context_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", "message"
    )
    return _map_records(sorted_df, format_partition, _EXAMPLE_SCHEMA)


def _summarise_examples(
    examples: Iterable[Record], template: DelimitedTemplate
) -> Record:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for example in examples:
        totals["formatted_chars"] += len(example["text"])
        for role, text in template.parse(example["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in filter(itemgetter("trained"), example["turns"]):
            loss_text = template.unescape(
                example["text"][span["text_start"] : span["text_end"]]
            )
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_examples(
    examples: DataFrame, template: DelimitedTemplate = DelimitedTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums of the parsed turns and the text covered by the loss mask.

    Single-row conversations are hashed before the shuffle. Hashing is sequential, so the rows of a multi-row
    conversation are streamed in order through a single task, which holds one batch in memory at a time.
    """

    def summarise_single_row(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            summary = (
                _summarise_examples([record], template) if record["is_whole"] else None
            )
            yield (
                {"conv_id": record["conv_id"], "summary": summary}
                if summary
                else record
            )

    def finalise_summaries(records: Iterator[Record]) -> Iterator[Record]:
        for conv_id, group in itertools.groupby(records, itemgetter("conv_id")):
            first = next(group)
            yield {
                "conv_id": conv_id,
                **(
                    first["summary"]
                    or _summarise_examples(itertools.chain([first], group), template)
                ),
            }

    partial_df = _map_records(
        examples,
        summarise_single_row,
        f"{_EXAMPLE_SCHEMA}, summary struct<{_SUMMARY_SCHEMA}>",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return _map_records(sorted_df, finalise_summaries, _SUMMARY_SCHEMA)
