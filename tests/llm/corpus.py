"""Small test corpora with near-duplicates, ties and edge cases. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

DOCS_SCHEMA = "doc_id bigint, text string"

# Extra columns whose names collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = "block shard size place lines removed words item cell chance whole margin row key_0 a.b".split()

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "one  two",
    "one\x0btwo\n",
    "É",
    "é",
    "a\xa0b",
    "\0",
    "x" * 70_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, fold: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if fold else {})
    )


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 400
) -> list[str]:
    """Generate words with a heavily skewed frequency distribution, including long and non-ASCII words."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return [
        ("w", "Wörd", "averyveryverylongword")[word_id % 3] + str(word_id)
        for word_id in word_ids
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def numbered(
    rng: random.Random, texts: list[str | None]
) -> list[tuple[int, str | None]]:
    """Assign IDs to the texts in random order, including negative and very large IDs."""
    ids = [2**62, -(2**62), *range(-5, len(texts) - 7)]
    return list(zip(rng.sample(ids, len(texts)), texts))


def generate_near_duplicate_docs(seed: int) -> list[tuple[int, str | None]]:
    """Generate edited variants of texts of many lengths, a large near-duplicate cluster, a shared passage and edge cases."""
    rng, texts = random.Random(seed), []
    passage = generate_words(rng, 30)
    for n_words in [1, 3, 5, 6, 8, 9, 10, 13, 14, 20, 24, 40, 60, 90, 300, 3000]:
        variants = [generate_words(rng, n_words) + rng.choice([[], [], passage])]
        for _ in range(7):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randrange(3 + n_words // 40)
                )
            )
        texts += variants
    cluster_base = generate_words(rng, 45)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(4)) for _ in range(70)
    ] + [["again"] * 40, ["again"] * 14, passage * 3]
    return numbered(
        rng,
        ["".join(word + rng.choice("    \n\t") for word in words) for words in texts]
        + EDGE_CASE_TEXTS,
    )


def min_id_by_component(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {vertex: {vertex} for vertex in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}
