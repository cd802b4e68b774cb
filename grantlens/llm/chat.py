"""Convert chat logs to training text, dropping conversations that are a prefix of a longer one.

A service that logs the full history with every request produces one conversation per turn, each a prefix
of the next. A rolling hash over the turns identifies every prefix, and an anti-join keeps the conversations
whose full hash matches no proper prefix. Deduplication shuffles only digests. This module uses only
built-in Spark functions.

Conversations are hashed and rendered in parts of `part_turns` turns, so that no task or row has to hold
an unbounded conversation, such as a placeholder ID shared by many sessions. Most have only part 0.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns
are ordered by `turn` with nulls last, then by role and the text's SHA-256. Only the order matters, not
the turn numbers. Duplicate rows count once, a null role becomes `unknown` and null text becomes empty.
Rows with a null `conv_id` are dropped. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lead,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from grantlens.llm.corpus import configure_session, store, text_or_empty
from grantlens.scale.joins import lookup
from grantlens.scale.numbering import number_rows_per_key

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 4096

_TURN_KEYS = ["conv_id", "turn", "role", "digest"]
_PART_KEYS = ["conv_id", "part"]
_HASH_HALVES = ["high", "low"]


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as `opening`, the role, a newline, the text, `closing` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, value: Column) -> Column:
        """Escape template markers in a role or text by inserting a space, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            value = replace(value, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return value


def deduplicate_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return `conv_id`, `n_copies` and `n_parts` for conversations that are not a prefix of a longer one.

    Among exact duplicates, the smallest `conv_id` is kept.
    """
    return _deduplicate_by_prefix(_split_into_parts(turns, part_turns))


def render_conversations(
    turns: DataFrame, template: Template = Template(), part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with its `n_turns`, `text` and `trained_spans`.

    Concatenating the parts' texts gives the full conversation. The spans (`start`, `end`, as code point
    offsets within the part) cover the trained role's messages and their closing markers.
    """
    return _render(_split_into_parts(turns, part_turns), template)


def format_chats(
    turns: DataFrame, template: Template = Template(), part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Deduplicate conversations by prefix and render the rest, each with its `n_copies` and `n_parts`."""
    split_turns = _split_into_parts(turns, part_turns)
    deduped = store(_deduplicate_by_prefix(split_turns)).withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )
    return _render(
        split_turns.join(deduped, _PART_KEYS), template, "n_copies", "n_parts"
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return valid turns with their `digest` and `part`. Long conversations are numbered with a distributed sort."""
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    configure_session(turns.sparkSession)
    role = coalesce("role", lit(UNKNOWN_ROLE))
    digest = unhex(sha2(text_or_empty(), 256))
    valid_turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        text_or_empty().alias("text"),
        digest.alias("digest"),
    )
    long_conv_ids = store(
        valid_turns.groupBy("conv_id")
        .count()
        .filter(col("count") > part_turns)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        # There are no hot keys, so all later steps can reuse a single shuffle on conv_id.
        return valid_turns.repartition("conv_id").withColumn(
            "part", lit(0).cast("long")
        )

    long_turns = lookup(
        valid_turns.select(*_TURN_KEYS), long_conv_ids, "conv_id", "semi"
    ).distinct()
    overflow_df = number_rows_per_key(
        long_turns, "conv_id", _turn_order(), "place"
    ).filter(col("place") > part_turns)
    parts = store(
        overflow_df.select(
            *_TURN_KEYS, floor((col("place") - 1) / part_turns).alias("part")
        )
    )
    return lookup(valid_turns, parts, _TURN_KEYS, "left").fillna({"part": 0})


def _deduplicate_by_prefix(split_turns: DataFrame) -> DataFrame:
    prefixes = _prefix_hashes(split_turns)
    by_full_hash = prefixes.filter("whole").groupBy(*_HASH_HALVES)
    distinct_conversations = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_copies"),
        (F.max("part") + 1).alias("n_parts"),
    )
    proper_prefixes = prefixes.filter("NOT whole").select(*_HASH_HALVES).distinct()
    return distinct_conversations.join(proper_prefixes, _HASH_HALVES, "anti").drop(
        *_HASH_HALVES
    )


def _prefix_hashes(split_turns: DataFrame) -> DataFrame:
    """Compute the hash of every conversation prefix, with `whole` marking the full conversation.

    The hash is the XOR of the turn hashes, which include each turn's position. Each part can therefore
    compute its rolling hash independently and then combine it with the totals of the preceding parts.
    """
    running_window = _part_window().rowsBetween(Window.unboundedPreceding, 0)
    turn_cols = ("part", "place", "role", "digest")
    rolling_hash = {
        half: bit_xor(xxhash64(lit(half), *turn_cols)).over(running_window)
        for half in _HASH_HALVES
    }
    local_hashes = store(
        split_turns.drop("text")
        .distinct()
        .withColumn("place", row_number().over(_part_window()))
        .withColumns(
            {**rolling_hash, "ends_part": lead("place").over(_part_window()).isNull()}
        )
        .select(*_PART_KEYS, "ends_part", *_HASH_HALVES)
    )

    part_totals = local_hashes.filter("ends_part")
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_hashes = part_totals.join(
        part_totals.filter("part = 1").select("conv_id"), "conv_id", "semi"
    ).select(
        *_PART_KEYS,
        struct(
            *(bit_xor(half).over(preceding_window).alias(half) for half in _HASH_HALVES)
        ).alias("carry"),
        lead("part").over(conv_window).alias("next_part"),
    )
    return lookup(local_hashes, store(carry_hashes), _PART_KEYS, "left").select(
        *_PART_KEYS,
        (col("ends_part") & col("next_part").isNull()).alias("whole"),
        *(
            col(half).bitwiseXOR(coalesce(col("carry")[half], lit(0))).alias(half)
            for half in _HASH_HALVES
        ),
    )


def _render(
    split_turns: DataFrame, template: Template, *passthrough_cols: str
) -> DataFrame:
    header = concat(lit(template.opening), template.defuse(col("role")), lit("\n"))
    body = concat(template.defuse(col("text")), lit(template.closing))
    end_offset = F.sum(length("header") + length("body") + 1).over(_part_window()) - 1
    span = struct((col("end") - length("body")).alias("start"), "end")
    rendered_turn = struct("end", concat("header", "body", lit("\n")).alias("text"))
    return (
        split_turns.dropDuplicates([*_TURN_KEYS, "part"])
        .withColumns({"header": header, "body": body})
        .withColumn("end", end_offset)
        .groupBy(*_PART_KEYS, *passthrough_cols)
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list(rendered_turn))["text"], "").alias(
                "text"
            ),
            sort_array(
                collect_list(when(col("role") == template.trained_role, span))
            ).alias("trained_spans"),
        )
    )


def _turn_order() -> list[Column | str]:
    return [col("turn").asc_nulls_last(), "role", "digest"]


def _part_window() -> WindowSpec:
    return Window.partitionBy(*_PART_KEYS).orderBy(*_turn_order())
