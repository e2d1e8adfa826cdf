"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form its completion, with a
loss mask covering the text and end-of-turn markers of the model's turns. Masks are derived from the conversation
structure, so text that contains a template marker cannot misalign them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import struct_of
from lendmart.llm.arrays import to_list_array, from_list_array
from lendmart.llm.tasks import compute_arrow_columns
from lendmart.llm.tokenizing import SharedTokenizer

SIDES = ("chosen", "rejected")

_SEGMENTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns; defaults to ChatML. Only ``model_role`` turns contribute to the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    model_role: str = "assistant"
    missing_role: str = "unknown"

    def segments(self, turns: Column) -> Column:
        """Render the turns as an array of segments, each with its ``text`` and a ``trained`` flag."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.before_role), turn["role"], F.lit(self.after_role)
            )
            body = F.concat(turn["text"], F.lit(self.end_of_turn))
            return F.array(
                struct_of(text=header, trained=F.lit(False)),
                struct_of(text=body, trained=turn["role"] == self.model_role),
                struct_of(text=F.lit(self.between_turns), trained=F.lit(False)),
            )

        return F.flatten(F.transform(turns, render_turn))


def _group_turns_by_pair(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate to one row per pair, with each side's roles and texts in turn order."""
    turn = struct_of(
        unnumbered=F.isnull("turn"),
        turn=F.col("turn"),
        role=F.coalesce("role", F.lit(template.missing_role)),
        text=F.coalesce("text", F.lit("")),
    )

    def collect_conversation(side: str) -> Column:
        sorted_turns = F.sort_array(F.collect_set(F.when(F.col("side") == side, turn)))
        return F.transform(
            sorted_turns, lambda x: x.dropFields("unnumbered", "turn")
        ).alias(side)

    valid_turns = turns.filter(F.isnotnull("pair_id") & F.col("side").isin(*SIDES))
    return valid_turns.groupBy("pair_id").agg(*map(collect_conversation, SIDES))


def _status() -> Column:
    chosen_turns, rejected_turns = (F.col(f"{side}_turns") for side in SIDES)
    both_have_answer = F.exists("chosen", lambda x: x["trained"]) & F.exists(
        "rejected", lambda x: x["trained"]
    )
    return (
        F.when(F.least(chosen_turns, rejected_turns) == 0, "one_sided")
        .when(
            F.greatest(chosen_turns, rejected_turns) == F.col("prompt_turns"),
            "identical",
        )
        .when(both_have_answer, "ok")
        .otherwise("no_answer")
    )


def _split_prompt_and_completions(
    pairs: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Split each pair into segments for the prompt (the longest common prefix) and both completions."""
    turn_matches = F.array_append(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prompt_turns = F.col("prompt_turns")
    return pairs.withColumn(
        "prompt_turns", (F.array_position(turn_matches, False) - 1).cast("int")
    ).select(
        "pair_id",
        prompt_turns,
        *(F.size(side).alias(f"{side}_turns") for side in SIDES),
        template.segments(F.slice("chosen", 1, prompt_turns)).alias("prompt"),
        *(
            template.segments(F.slice(side, prompt_turns + 1, F.size(side))).alias(side)
            for side in SIDES
        ),
    )


def _tokenize_segments(
    segmented: DataFrame, tokenizer: SharedTokenizer
) -> dict[str, Column]:
    """Build the token id and loss mask columns. Segments are tokenized separately, so no token is partly masked."""
    parts = ("prompt", *SIDES)

    def tokenize(pairs: pa.Array) -> list[pa.Array]:
        segments, offsets = from_list_array(pairs)
        tokens = tokenizer.open().encode(segments.field("text"))
        lengths = np.diff(tokens.offsets)
        part_ids, loss_mask = (
            np.repeat(segments.field(name).to_numpy(False), lengths)
            for name in ("part", "trained")
        )
        indices_by_part = [
            np.flatnonzero(part_ids == part_id) for part_id in range(len(parts))
        ]

        def group_by_pair(values: np.ndarray, indices: np.ndarray) -> pa.Array:
            return to_list_array(
                values[indices], np.searchsorted(indices, tokens.offsets[offsets])
            )

        return [
            *(group_by_pair(tokens.ids, idx) for idx in indices_by_part),
            *(group_by_pair(loss_mask, idx) for idx in indices_by_part[1:]),
        ]

    def add_part_id(part: str) -> Column:
        return F.transform(
            part, lambda segment: segment.withField("part", F.lit(parts.index(part)))
        )

    fields = {f"{part}_ids": "array<int>" for part in parts} | {
        f"{side}_mask": "array<boolean>" for side in SIDES
    }
    return compute_arrow_columns(
        segmented,
        F.concat(*map(add_part_id, parts)),
        tokenize,
        fields,
        _SEGMENTS_PER_BATCH,
    )


def format_preferences(
    turns: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training record per pair from rows of ``pair_id``, ``side``, ``turn``, ``role`` and ``text``.

    Each record has the ``prompt``, ``chosen`` and ``rejected`` texts, their token ``_ids``, a ``_mask`` per completion,
    and ``_turns`` counts for the prompt and each full conversation. ``status`` is ``ok`` or the reason the pair is
    unusable for training: ``one_sided``, ``identical``, or ``no_answer`` if a completion has no model turn.

    Rows with a null pair id or a side other than ``chosen`` or ``rejected`` are dropped, as are exact duplicates.
    Turns are sorted by number with nulls last, then by role and text. A null role becomes ``missing_role`` and a null
    text becomes empty. Nothing is truncated: like a document, a pair is one row regardless of length. Empty input
    gives empty output, and other columns are ignored.
    """
    segmented = _split_prompt_and_completions(
        _group_turns_by_pair(turns, template), template
    )
    text_columns = {
        part: F.array_join(F.col(part)["text"], "") for part in ("prompt", *SIDES)
    }
    token_columns = _tokenize_segments(
        segmented, SharedTokenizer.read(turns.sparkSession, tokenizer_file)
    )
    return segmented.withColumns({**text_columns, **token_columns, "status": _status()})
