"""Format conversations for fine-tuning, with loss masks aligned by token offsets.

Each turn is rendered as `<|im_start|>role<|im_sep|>text<|im_end|>` plus a newline. The three markers are appended to
the tokenizer's vocabulary as special tokens. Every text is enclosed by markers, so no token crosses a turn boundary.
To prevent special token injection, `<|` and its escaped forms get a backslash after the `<` in roles and texts.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
)
from tokenizers import Tokenizer

from pricelake.llm.arrays import concat_ranges, find_runs, split_batches_by_bytes
from pricelake.llm.frames import null_to_empty, record
from pricelake.llm.tokens import broadcast_tokenizer, load_tokenizer
from pricelake.operators.numbering import number_rows
from pricelake.operators.skew import join_summary
from pricelake.sources.scratch import materialize_observing

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
TURNS_PER_PART = 1024

_TURN_SUFFIX = END + "\n"
_ESCAPED = re.compile(r"<\\(?=\\*\|)")
_TEXT_BYTES_PER_BATCH = 2**19
_DIGESTS_PER_BATCH = 2**12


def escape(text: Column) -> Column:
    """Escape every `<|` in the text. Reversible with `unescape`."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into its original (role, text) pairs."""
    turns = (
        turn.removesuffix(_TURN_SUFFIX).split(SEPARATOR)
        for turn in formatted.split(START)[1:]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str | None = None,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as full conversations, and tokenize each once.

    Returns `conv_id`, `part`, the `formatted` text, its `input_ids`, and a `loss_mask` that is true for the text
    tokens of `trained_roles` and, with `train_on_end`, their end markers. A conversation normally yields one row,
    part 0. Conversations with more than `turns_per_part` turns are split into parts that are tokenized in parallel;
    concatenating the parts gives the encoding of the full conversation. Texts are never split or truncated.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation. Turns are
    ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as repeated turns. Empty input
    yields empty output. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns_df.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_chat_tokenizer(tokenizer_broadcast)
        for batch in split_batches_by_bytes(
            batches, "formatted", _TEXT_BYTES_PER_BATCH
        ):
            encodings = tokenizer.encode_batch(
                batch["formatted"].to_pylist(), add_special_tokens=False
            )
            masks = [
                _build_loss_mask(
                    np.array(encoding.offsets), layout.values, train_on_end
                )
                for encoding, layout in zip(encodings, batch["layout"])
            ]
            yield (
                batch.drop_columns("layout")
                .append_column(
                    "input_ids",
                    pa.array(
                        [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                    ),
                )
                .append_column("loss_mask", pa.array(masks, pa.list_(pa.bool_())))
            )

    sorted_turns = sort_array(
        collect_list(struct("unnumbered", "turn", "role", "text"))
    )
    parts = (
        _group_into_parts(turns_df, turns_per_part)
        .repartition("conversation", "part")
        .groupBy("conversation", "part")
    )
    conversations_df = parts.agg(
        transform(sorted_turns, lambda turn: _render_turn(turn, trained_roles)).alias(
            "turns"
        )
    ).select(
        col("conversation.id").alias("conv_id"),
        "part",
        concat_ws("", "turns.rendered").alias("formatted"),
        col("turns.layout").alias("layout"),
    )
    schema = conversations_df.drop("layout").schema.toNullable().toDDL()
    return conversations_df.mapInArrow(
        encode_batches, f"{schema}, input_ids array<int>, loss_mask array<boolean>"
    )


def digest_formatted(
    formatted_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode the output of `format_conversations` and hash the model's input for validation against the source.

    Returns per `conv_id`: `n_turns`; `turns_sha256`, over role, newline, text, newline for each turn;
    `loss_chars` and `loss_sha256`, over the unescaped text selected by the loss mask; and `formatted_chars`.
    Hashing is sequential, so the decoded parts of a conversation are streamed in order through a single task.
    """
    tokenizer_broadcast = broadcast_tokenizer(formatted_df.sparkSession, tokenizer_path)
    id_type = formatted_df.schema["conv_id"].dataType.simpleString()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_chat_tokenizer(tokenizer_broadcast)
        for batch in batches:
            parts = [
                _decode_part(tokenizer, ids.values, mask.values)
                for ids, mask in zip(batch[2], batch[3])
            ]
            decoded_batch = pa.RecordBatch.from_pylist(parts)
            yield decoded_batch.append_column(
                "conv_id", batch["conv_id"]
            ).append_column("part", batch["part"])

    decoded_df = formatted_df.select(
        "conv_id", "part", "input_ids", "loss_mask"
    ).mapInArrow(
        decode_batches,
        f"n_turns long, turns string, loss string, formatted_chars long, conv_id {id_type}, part long",
    )
    digest_schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    sorted_df = decoded_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(_digest_parts, f"conv_id {id_type}, {digest_schema}")


def build_chat_tokenizer(tokenizer_broadcast: Broadcast) -> Tokenizer:
    """Load the broadcast tokenizer and add the turn markers as special tokens."""
    tokenizer = load_tokenizer(tokenizer_broadcast)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    for token in tokenizer.get_added_tokens_decoder().values():
        if token.special and "<|" not in token.content:
            raise ValueError(f"a text could forge the special token {token.content}")
    return tokenizer


def _group_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    turns_df = turns_df.select(
        record(id=col("conv_id")).alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    oversized_df = (
        turns_df.groupBy("conversation").count().filter(col("count") > turns_per_part)
    )
    oversized_df, metrics = materialize_observing(
        oversized_df, conversations=count("*")
    )
    unsplit_df = turns_df.withColumn("part", lit(0).cast("long"))
    if not metrics["conversations"]:
        return unsplit_df
    numbered_df = number_rows(
        turns_df.join(oversized_df, "conversation", "left_semi"),
        turns_df.columns,
        "number",
    )
    offsets_df = numbered_df.groupBy("conversation").agg(F.min("number").alias("first"))
    part = expr(f"(number - first) div {turns_per_part}").alias("part")
    split_df = join_summary(numbered_df, offsets_df, ["conversation"]).select(
        *turns_df.columns, part
    )
    return unsplit_df.join(oversized_df, "conversation", "left_anti").union(split_df)


def _render_turn(turn: Column, trained_roles: Sequence[str]) -> Column:
    text = escape(turn["text"])
    rendered = concat(
        lit(START), escape(turn["role"]), lit(SEPARATOR), text, lit(_TURN_SUFFIX)
    )
    layout = record(
        length=F.length(rendered),
        text_length=F.length(text),
        trained=turn["role"].isin(*trained_roles),
    )
    return record(rendered=rendered, layout=layout)


def _build_loss_mask(
    token_spans: np.ndarray, layout: pa.StructArray, train_on_end: bool
) -> np.ndarray:
    """Mark the tokens whose character spans overlap a trained role's text. Both sets of spans must be sorted."""
    lengths, text_lengths, is_trained = (
        field.to_numpy(zero_copy_only=False) for field in layout.flatten()
    )
    ends = np.cumsum(lengths) - len(_TURN_SUFFIX)
    starts = (ends - text_lengths)[is_trained]
    ends = ends[is_trained] + (len(END) if train_on_end else 0)
    token_starts = np.searchsorted(token_spans[:, 1], starts, "right")
    token_stops = np.searchsorted(token_spans[:, 0], ends, "left")
    mask = np.zeros(len(token_spans), bool)
    mask[concat_ranges(token_starts, token_stops - token_starts)] = True
    return mask


def _decode_part(tokenizer: Tokenizer, ids: pa.Array, mask: pa.Array) -> dict:
    ids, mask = ids.to_numpy().tolist(), mask.to_numpy(zero_copy_only=False)
    loss_runs = [
        ids[start : start + length]
        for start, length in zip(*find_runs(mask))
        if mask[start]
    ]
    full_text, *loss_texts = tokenizer.decode_batch(
        [ids, *loss_runs], skip_special_tokens=False
    )
    turns = parse_turns(full_text)
    return {
        "n_turns": len(turns),
        "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
        "loss": "".join(map(unescape, loss_texts)),
        "formatted_chars": len(full_text),
    }


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    slices = split_batches_by_bytes(
        chain([first_batch], batches), "turns", _TEXT_BYTES_PER_BATCH
    )
    parts = (part for batch in slices for part in batch.to_pylist())
    digests = (
        (conv_id, _digest_conversation(group))
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        conv_ids, rows = zip(*chunk)
        yield pa.RecordBatch.from_pylist(rows).add_column(
            0, "conv_id", pa.array(conv_ids, first_batch["conv_id"].type)
        )


def _digest_conversation(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
