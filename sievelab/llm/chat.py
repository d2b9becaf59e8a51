"""Render chat transcripts as training text with per-turn spans, using any chat template.

A template is an opaque function from a list of (role, text) to a string. It is called on successively longer
prefixes of a conversation. The difference between consecutive renderings is the newest turn, and re-rendering that
turn with placeholder text locates its text span. If a rendering does not start with the previous one, the template
has rewritten history, as templates that drop earlier reasoning do.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievelab.llm.tasks import (
    MAX_BATCH_BYTES,
    limit_arrow_batch_size,
    iter_sorted_groups,
    sanitize_text,
)
from sievelab.operators.ordering import with_position

Message = tuple[str, str]
Template = Callable[[Sequence[Message]], str]

TAGS = ("<turn>", "<text>", "</turn>")
PART_SCHEMA = (
    "conv_id long, first_turn long, rewrites_history boolean, text string, "
    "turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>>"
)
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# Private-use characters are unaffected by trimming, case conversion and escaping.
_PLACEHOLDER = "\ue000\ue001\ue002"
_TAGGED_TURN_PATTERN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and template tags so that message text cannot open or close a turn."""
    text = text.replace("\\", "\\\\")
    for tag in TAGS:
        text = text.replace(tag, f"<\\{tag[1:]}")
    return text


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def tagged(messages: Sequence[Message]) -> str:
    """Render messages with the built-in tag-based template."""
    return "".join(
        f"<turn>{escape(role)}<text>{escape(text)}</turn>\n" for role, text in messages
    )


def parse_tagged(rendered: str) -> list[Message]:
    """Parse the output of `tagged` back into messages."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TAGGED_TURN_PATTERN.findall(rendered)
    ]


def _common_prefix_length(text: str, other: str) -> int:
    return len(other) if text.startswith(other) else len(commonprefix([text, other]))


def _find_text_span(
    template: Template, messages: Sequence[Message], rendered: str
) -> tuple[int, int]:
    """Return the span of the last message's text in `rendered`, or an empty span if the template omits it."""
    prefix, match, suffix = template(
        [*messages[:-1], (messages[-1][0], _PLACEHOLDER)]
    ).rpartition(_PLACEHOLDER)
    start = _common_prefix_length(rendered, prefix) if match else len(rendered)
    tail = rendered[max(start, len(rendered) - len(suffix)) :]
    return start, len(rendered) - _common_prefix_length(tail[::-1], suffix[::-1])


def render_parts(
    template: Template,
    messages: Sequence[Message],
    loss_roles: Collection[str],
    n_context: int = 0,
) -> Iterator[dict]:
    """Yield the rendered parts of `messages[n_context:]`, using the first `n_context` messages only as context."""
    previous = template(messages[:n_context]) if n_context else ""
    part_start, part = len(previous), {
        "first_turn": n_context,
        "rewrites_history": False,
        "turns": [],
    }
    for turn_idx in range(n_context, len(messages)):
        rendered = template(messages[: turn_idx + 1])
        start = _common_prefix_length(rendered, previous)
        if start < len(previous):
            if part["turns"]:
                yield part | {"text": previous[part_start:]}
            part_start, part = 0, {
                "first_turn": turn_idx,
                "rewrites_history": True,
                "turns": [],
            }
        text_start, text_end = _find_text_span(
            template, messages[: turn_idx + 1], rendered
        )
        offsets = {
            "start": start,
            "end": len(rendered),
            "text_start": max(text_start, start),
            "text_end": text_end,
        }
        span = {
            name: max(offset, start) - part_start for name, offset in offsets.items()
        }
        part["turns"].append(
            span
            | {
                "role": messages[turn_idx][0],
                "loss": messages[turn_idx][0] in loss_roles,
            }
        )
        previous = rendered
    if part["turns"]:
        yield part | {"text": previous[part_start:]}


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += len(row.get("text", "")) + 1024
        if estimated_bytes >= MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def format_conversations(
    turns_df: DataFrame,
    template: Template = tagged,
    *,
    loss_roles: Collection[str] = ("assistant",),
    turn_local: bool = False,
    window: int = 64,
    look_back: int = 8,
) -> DataFrame:
    """Render `turns_df` (`conv_id`, `turn`, `role`, `text`) into parts, each with a `text` and its `turns` spans.

    `start` and `end` delimit a turn, and `text_start` and `text_end` its message text, as code point offsets into the
    part. The loss mask covers the text of spans marked `loss`. `first_turn` is the number of turns before the part.

    A single task calls the template on every prefix of a conversation, so run time is quadratic in conversation
    length. Each conversation produces one part unless the template rewrites history. In that case a part marked
    `rewrites_history` starts a new example, which contains the rewritten history but has spans only for the new turns.

    Set `turn_local` if the template, like the built-in one, never rewrites history and its output for a turn depends
    only on that turn and the previous `look_back` turns, not on their positions. Conversations are then rendered in
    parallel, `window` turns at a time, and concatenating the parts in order gives the full rendering.
    A rewrite after the first window raises an error, because its example would be missing the earlier turns.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation. Null `turn` values
    sort last, with ties broken by role and then by the MD5 of the text. Duplicate rows are all rendered, and other
    columns are ignored. Turns are never truncated. Empty input returns an empty DataFrame.
    """
    if not 0 < look_back <= window:
        raise ValueError("look_back must be between 1 and window.")
    limit_arrow_batch_size(turns_df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(PART_SCHEMA))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, window_id), rows in iter_sorted_groups(
            batches, "conv_id", "window"
        ):
            n_context = look_back if window_id else 0
            for part in render_parts(
                template,
                [(row["role"], row["text"]) for row in rows],
                loss_roles,
                n_context,
            ):
                if n_context and part["rewrites_history"]:
                    raise ValueError(
                        f"The template rewrites conversation {conv_id}, so it is not turn_local."
                    )
                yield part | {
                    "conv_id": conv_id,
                    "first_turn": part["first_turn"] - n_context + window_id * window,
                }

    df = turns_df.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        F.md5(sanitize_text("text")).alias("digest"),
        sanitize_text("text").alias("text"),
    )
    df = with_position(df, ["unnumbered", "turn", "role", "digest"], by=["conv_id"])
    window_ids = F.expr(
        f"sequence(position div {window}, least(position + {look_back}, group_size - 1) div {window})"
    )
    window_col = F.explode(window_ids) if turn_local or template is tagged else F.lit(0)
    df = df.select("conv_id", window_col.alias("window"), "position", "role", "text")
    df = df.repartition("conv_id", "window").sortWithinPartitions(
        "conv_id", "window", "position"
    )
    return df.mapInArrow(
        lambda batches: _to_record_batches(render_partition(batches), schema),
        PART_SCHEMA,
    )


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from parts rendered with the built-in template.

    `turns_sha256` hashes role, newline, text, newline for every turn parsed from the rendering, and `loss_sha256`
    hashes the unescaped text under the loss mask, so both can be validated against the source. Hashing is inherently
    sequential, so a single task streams through a conversation's parts, holding one batch in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, conv_parts in iter_sorted_groups(batches, "conv_id"):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in conv_parts:
                messages = parse_tagged(part["text"])
                loss_spans = [
                    slice(turn["text_start"], turn["text_end"])
                    for turn in part["turns"]
                    if turn["loss"]
                ]
                loss_text = "".join(unescape(part["text"][span]) for span in loss_spans)
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in messages).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(messages)
                loss_chars += len(loss_text)
                formatted_chars += len(part["text"])
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield dict(zip(schema.names, values, strict=True))

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(hash_partition(batches), schema),
        DIGEST_SCHEMA,
    )
