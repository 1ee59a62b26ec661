"""Tokenize conversations into token ids and a loss mask, encoding each segment separately.

A turn is ``<turn>`` role ``<text>`` content ``</turn>``. The three delimiters use reserved ids after the
vocabulary and are inserted directly, never encoded from text, so content cannot inject one and no token
spans a segment boundary. The mask is computed from prefix sums of the segment lengths. Control strings in
roles and content are also escaped, so the formatted text is as unambiguous as the ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wardlens.llm.tasks import (
    ROWS_AT_ONCE,
    batch_column_with_setup,
    vectorize_row_function,
)
from wardlens.llm.vocabulary import read_tokenizer
from wardlens.llm.words import coverage_mask, find_true_runs, text_or_empty
from wardlens.operators.lookup import join_lookups
from wardlens.operators.ordering import running_totals
from wardlens.sources.scratch import materialize

PART_BYTES = 2**20
TURN_OVERHEAD = 16
TIE_BREAK_CHARACTERS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, the roles included in the loss mask, and whether their end delimiter is included too."""

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False


class ChatCodec:
    """Encode turns to token ids and decode them back, using a chat template and a lossless tokenizer."""

    def __init__(self, tokenizer_json: str, template: ChatTemplate) -> None:
        self.template = template
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.marks = (template.turn_start, template.text_start, template.turn_end)
        self.first_reserved = max(self.tokenizer.get_vocab().values()) + 1
        special = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        control_tokens = [*self.marks, *special]
        if len(set(self.marks)) < 3 or any(
            len(token) < 2 or "\\" in token for token in control_tokens
        ):
            raise ValueError(
                "Marks must differ, have at least two characters and hold no backslash."
            )
        escape_patterns = (
            f"(?<={re.escape(token[0])})(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        self.needs_backslash = re.compile("|".join([r"(?=\\)", *escape_patterns]))
        if self.decode(self.encode(sample := " Two  Lines\n\té")) != sample:
            raise ValueError(
                "The tokenizer must decode to exactly the text it encoded."
            )

    def escape(self, text: str) -> str:
        """Double each backslash, and insert one after the first character of each control string."""
        return self.needs_backslash.sub(r"\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def encode(self, text: str) -> list[int]:
        """Encode one segment into token ids."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> str:
        """Decode one segment's token ids into text."""
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def assemble(
        self, roles: list[str], texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, str]:
        """Return the token ids, loss mask and formatted text for consecutive turns."""
        turn_start, text_start, turn_end = (
            [self.first_reserved + offset] for offset in range(3)
        )
        segments, formatted = [], []
        for role, text in zip(map(self.escape, roles), map(self.escape, texts)):
            segments += [
                turn_start,
                self.encode(role),
                text_start,
                self.encode(text),
                turn_end,
            ]
            formatted += [self.marks[0], role, self.marks[1], text, self.marks[2]]
        end_offsets = np.cumsum(list(map(len, segments))).reshape(-1, 5)
        loss_ends = end_offsets[[role in self.template.trained_roles for role in roles]]
        mask = coverage_mask(
            end_offsets[-1, -1],
            loss_ends[:, 2],
            loss_ends[:, 4 if self.template.train_on_end else 3],
        )
        return np.concatenate(segments).astype(np.int32), mask, "".join(formatted)

    def read(
        self, ids: list[int], mask: list[bool]
    ) -> tuple[list[tuple[str, str]], str]:
        """Decode token ids into each turn's role and content, plus the text selected by the loss mask."""

        def decode_span(start: int, stop: int) -> str:
            return self.unescape(
                self.decode(
                    [token for token in ids[start:stop] if token < self.first_reserved]
                )
            )

        boundaries = (
            np.flatnonzero(np.array(ids) >= self.first_reserved).reshape(-1, 3).tolist()
        )
        turns = [
            (decode_span(start, text_start), decode_span(text_start, end))
            for start, text_start, end in boundaries
        ]
        return turns, "".join(
            decode_span(*span) for span in find_true_runs(np.array(mask))
        )


def _build_codec_column(
    spark: SparkSession,
    path: str | None,
    template: ChatTemplate,
    method: Callable,
    return_type: str,
    *input_cols: str,
) -> Column:
    tokenizer_json = read_tokenizer(path)
    ChatCodec(
        tokenizer_json, template
    )  # Validate the template and tokenizer before any task runs.
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    return batch_column_with_setup(
        lambda: vectorize_row_function(
            partial(method, ChatCodec(tokenizer_bc.value, template))
        ),
        return_type,
        *input_cols,
    )


def _with_parts(turns: DataFrame, order_by: list[str], part_bytes: int) -> DataFrame:
    """Add ``part``: the turn's byte offset within its conversation, integer-divided by ``part_bytes``."""
    keyed_df = turns.withColumn("conversation", F.struct("conv_id"))
    sizes_df = keyed_df.groupBy("conversation").agg(F.sum("size").alias("whole_size"))
    oversized_df = materialize(sizes_df.where(F.col("whole_size") > part_bytes))
    if oversized_df.isEmpty():
        return turns.withColumn("part", F.lit(0).cast("long"))
    joined_df = join_lookups(
        keyed_df, {"conversation": oversized_df}, spread_by="tie_break"
    )
    cumulative_df = running_totals(
        materialize(joined_df.where("whole_size IS NOT NULL")),
        ["conv_id"],
        order_by,
        {"so_far": "size"},
    )
    split_df = cumulative_df.withColumn(
        "part", F.expr(f"(so_far - size) DIV {part_bytes}")
    ).drop("so_far")
    return (
        joined_df.where("whole_size IS NULL")
        .withColumn("part", F.lit(0))
        .unionByName(split_df)
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    The result has ``conv_id``, ``part``, ``input_ids``, ``loss_mask`` and ``formatted``. Each conversation
    produces one row with part 0, unless it exceeds ``part_bytes``. It is then split at turn boundaries into
    parts with increasing numbers, so no task has to collect it in full. A single turn is never split.

    A null role or text is treated as an empty string. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as repeated turns. Rows with a null id form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    role = text_or_empty("role")
    text = text_or_empty("text")
    order_by = ["unnumbered", "turn", "role", "tie_break"]
    prepared_df = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        F.concat(
            F.left(text, F.lit(TIE_BREAK_CHARACTERS)),
            F.lit("\0"),
            F.hex(F.xxhash64(text)),
        ).alias("tie_break"),
        text.alias("text"),
        (F.octet_length(role) + F.octet_length(text) + TURN_OVERHEAD).alias("size"),
    )
    return_type = "input_ids array<int>, loss_mask array<boolean>, formatted string"
    example = _build_codec_column(
        turns.sparkSession,
        tokenizer_path,
        template,
        ChatCodec.assemble,
        return_type,
        "said.role",
        "said.text",
    )
    return (
        _with_parts(prepared_df, order_by, part_bytes)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct(*order_by, "text"))).alias("said"))
        .select("conv_id", "part", example.alias("example"))
        .select("conv_id", "part", "example.*")
    )


def decode_examples(
    examples: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Add unescaped ``turns`` and ``loss_text`` columns, decoded from each example's token ids and loss mask."""
    return_type = "turns array<struct<role: string, text: string>>, loss_text string"
    decoded = _build_codec_column(
        examples.sparkSession,
        tokenizer_path,
        template,
        ChatCodec.read,
        return_type,
        "input_ids",
        "loss_mask",
    )
    decoded_df = examples.withColumn("turns", decoded)
    return decoded_df.withColumns(
        {"turns": F.col("turns.turns"), "loss_text": F.col("turns.loss_text")}
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute digests of decoded examples, to verify that formatting is lossless and the loss mask is correct.

    Returns, per conversation: ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed per turn),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. Partial SHA-256 digests cannot be merged,
    so the parts of a long conversation are streamed sequentially through a single task.
    """
    digest_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType.fromDDL(
        f"conv_id {examples.schema['conv_id'].dataType.simpleString()}, {digest_ddl}"
    )
    arrow_type = pa.struct(to_arrow_schema(schema))

    def compute_digest(conv_id: object, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                ).encode()
            )
            loss_hash.update(part["loss_text"].encode())
            n_turns += len(part["turns"])
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            compute_digest(*conversation)
            for conversation in groupby(parts, key=lambda part: part["conv_id"])
        )
        for digest_batch in batched(digests, ROWS_AT_ONCE):
            yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, arrow_type))

    parts_df = examples.selectExpr(
        "conv_id", "part", "turns", "loss_text", "length(formatted) AS formatted_chars"
    )
    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_partition, schema)
    )
