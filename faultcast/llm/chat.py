"""Chat formatting with perspective rotation: each participant is rendered as the assistant in turn.

A conversation is rendered in ChatML once per participant. That participant's turns become ``assistant``
messages, and only those contribute to the loss. Other speakers' turns become named ``user`` messages.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultcast.functions.sql import aggregate
from faultcast.llm.batches import map_batches, plain_text, slice_by_bytes
from faultcast.llm.tokens import ByteLevelBpe
from faultcast.operators.joins import Lookup
from faultcast.operators.ordering import with_running_aggregates
from faultcast.storage import spool

SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

# Characters to percent-encode in speaker names. "%" comes first to avoid double encoding.
_ESCAPED_CHARS = "%<>| \t\n\v\f\r"
_TURN_SORT_KEY = ("unnumbered", "turn", "tie")
_SORTED_TURNS_EXPR = (
    f"sort_array(collect_list(struct({', '.join(_TURN_SORT_KEY)}, role, text)))"
)
# Fixed overhead added to each turn's text and name length, which bounds the number of short turns in a part.
_TURN_CHARS = 64
_PARTS_PER_GROUP = 16
_SLAB_ROWS = 100


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    """Return turns with their sort key and ``size``. The id is wrapped in a struct to make joins null-safe."""
    normalized = conversations.select(
        "conv_id", "turn", F.col("role").cast("string"), plain_text()
    )
    return normalized.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NULL AS unnumbered",
        "turn",
        "xxhash64(role, text) AS tie",
        "role",
        "text",
        f"bigint(length(text)) + nvl(length(role), 0) + {_TURN_CHARS} AS size",
    )


def _whole(turns: DataFrame) -> DataFrame:
    """Return one row per conversation and participant, for conversations that fit in a single part."""
    speakers_expr = f"array_distinct(filter(turns.role, role -> role != '{SYSTEM}'))"
    grouped = aggregate(turns, ["conversation"], {"turns": _SORTED_TURNS_EXPR})
    return grouped.selectExpr(
        "conversation",
        "0L AS part",
        "turns",
        f"explode({speakers_expr}) AS perspective",
    )


def _split_into_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Return one row per part and participant. No task holds more than a few parts of a conversation."""
    cumulative = with_running_aggregates(
        turns,
        ["conversation"],
        _TURN_SORT_KEY,
        {"through": F.col("size")},
        slab_rows=_SLAB_ROWS,
    )
    with_part = cumulative.withColumn(
        "part", F.expr(f"(through - size) div {part_chars}")
    )
    parts = aggregate(
        with_part, ["conversation", "part"], {"turns": _SORTED_TURNS_EXPR}
    )
    speakers = (
        turns.filter(f"role != '{SYSTEM}'")
        .selectExpr("conversation", "role AS perspective", "total")
        .distinct()
    )
    salted_speakers = speakers.withColumn(
        "lot",
        F.expr(f"explode(sequence(0, total div {part_chars * _PARTS_PER_GROUP}))"),
    )
    joined = parts.withColumn("lot", F.expr(f"part div {_PARTS_PER_GROUP}")).join(
        salted_speakers, ["conversation", "lot"]
    )
    return joined.select("conversation", "part", "turns", "perspective")


def _render_dialogues(perspectives: DataFrame) -> DataFrame:
    escaped_role = reduce(
        lambda expr, char: f"replace({expr}, chr({ord(char)}), '%{ord(char):02X}')",
        _ESCAPED_CHARS,
        "t.role",
    )
    user_label = f"nvl('user name=' || {escaped_role}, 'user')"
    speaker = f"CASE t.role WHEN perspective THEN 'assistant' WHEN '{SYSTEM}' THEN 'system' ELSE {user_label} END"
    sanitized_text = (
        r"regexp_replace(t.text, r'<\|(im_start|im_end|endoftext)\|>', '<¦$1¦>')"
    )
    header = f"'{OPEN}' || {speaker} || '\\n'"
    body = f"{sanitized_text} || '{CLOSE}'"
    message_expr = (
        f"struct({header} AS head, {body} AS body, t.role <=> perspective AS own)"
    )
    span_expr = "struct(at.next + length(m.head) AS start, at.next + length(m.head) + length(m.body) AS end)"
    loss_spans_expr = f"""aggregate(
        messages,
        struct(0 AS next, cast(array() AS array<struct<start: int, end: int>>) AS spans),
        (at, m) -> struct(
            at.next + length(m.head) + length(m.body) + 1 AS next,
            if(m.own, array_append(at.spans, {span_expr}), at.spans) AS spans),
        at -> at.spans)"""
    return perspectives.withColumn(
        "messages", F.expr(f"transform(turns, t -> {message_expr})")
    ).selectExpr(
        "conversation.conv_id",
        "perspective",
        "part",
        "size(turns) AS n_turns",
        "array_join(transform(messages, m -> m.head || m.body || '\\n'), '') AS text",
        f"{loss_spans_expr} AS loss_spans",
    )


def render_perspectives(
    conversations: DataFrame, part_chars: int = 65_536
) -> DataFrame:
    """Render ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) once for each participant.

    Returns ``conv_id``, ``perspective`` (the participant's role), ``part``, ``n_turns``, ``text`` and
    ``loss_spans``: the half-open code point ranges to train on, each covering one of the participant's messages
    and its end marker. Conversations longer than ``part_chars`` are split into parts at turn boundaries. Parts
    are chunks of one dialogue, not standalone training examples: see :func:`with_part_offsets`.

    Every role except ``system`` is a participant. Conversations without participants and empty input yield no rows.
    Whitespace and markup in names are percent-encoded, so distinct speakers keep distinct names. A null role is
    rendered as an unnamed user and gets no perspective, as it may represent several people. Null text is treated
    as empty, null turn numbers sort last, ties are broken by a content hash, and duplicate rows are kept as
    repeated turns. Rows with a null id form one conversation. Message delimiters and end-of-text markers in
    the text are escaped to prevent special token injection. Other columns are ignored.
    """
    turns = _prepare_turns(conversations)
    sizes = aggregate(
        turns, ["conversation"], {"total": "sum(size)", "n_rows": "count(*)"}
    )
    oversized = Lookup.of(sizes.filter(f"total > {part_chars}"), ["conversation"])
    perspectives = _whole(oversized.unmatched(turns))
    if oversized.n_keys:
        perspectives = perspectives.union(
            _split_into_parts(spool(oversized.matched(turns)), part_chars)
        )
    return _render_dialogues(perspectives)


def with_part_offsets(dialogues: DataFrame) -> DataFrame:
    """Add ``start`` to rendered parts: the offset of each part's text and spans within the full dialogue."""
    text_length = F.length("text")
    end_offsets = with_running_aggregates(
        spool(dialogues),
        ["conv_id", "perspective"],
        ["part"],
        {"start": text_length},
        slab_rows=_SLAB_ROWS,
    )
    return end_offsets.withColumn("start", F.col("start") - text_length)


def _tokenize(
    tokenizer: ByteLevelBpe, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = None
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        encode = encode or tokenizer.encoder()
        input_ids, masks = [], []
        for text, spans in zip(
            chunk["text"].to_pylist(), chunk["loss_spans"].to_pylist(), strict=True
        ):
            boundaries = [
                0,
                *(span[field] for span in spans for field in ("start", "end")),
                len(text),
            ]
            segments = [encode(text[start:end]) for start, end in pairwise(boundaries)]
            input_ids.append(np.concatenate(segments).astype(np.int32))
            masks.append(
                np.repeat(
                    np.arange(len(segments)) % 2 == 1,
                    [len(segment) for segment in segments],
                )
            )
        yield chunk.append_column("input_ids", pa.array(input_ids)).append_column(
            "loss_mask", pa.array(masks)
        )


def with_token_masks(dialogues: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Tokenize rendered dialogues, adding ``input_ids`` and a ``loss_mask`` that is true for tokens to train on.

    The text is split at span boundaries before tokenization, so no token is only partly inside a loss span.
    """
    dialogues = dialogues.drop("input_ids", "loss_mask")
    token_schema = StructType.fromDDL("input_ids array<int>, loss_mask array<boolean>")
    return map_batches(
        dialogues,
        partial(_tokenize, tokenizer),
        StructType([*dialogues.schema, *token_schema]),
    )
