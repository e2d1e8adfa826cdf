"""Shared sample texts and helpers for the corpus operator tests. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lendmart.operators.reshape import create_literal_df

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "  Two  spaces,\n\n\ttabs and a trailing one ",
    "it's 12.5% WE'LL see:\"quoted\" (end).",
    "naïve é ΟΔΟΣ İstanbul 你好，世界 こんにちは 😀 \U0010ffff",
    "no  break  em　 wide\u0085 next \nline\x1c \x00 nul",
    "a <|endoftext|> b<|startoftext|>. <s> </s> <unk> <0x41>",
    " " * 70 + "a" * 300,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("etaoinshré"[int(digit)] for digit in str(word_id * 37))
        for word_id in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    }


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
