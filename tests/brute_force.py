"""Python reference implementations for results that SQL cannot express, written for clarity and small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

Edges = list[tuple[int, int]]


def terms(text: str | None) -> list[str]:
    words = (
        re.sub(r"\A[^a-z]+|[^a-z]+\Z", "", word)
        for word in re.split("[ \t\n\r\f]", (text or "").lower())
    )
    return [word for word in words if word]


def resolved_edges(citations: Iterable[tuple]) -> Edges:
    return [(src, dst) for src, dst in citations if dst is not None]


def ends(edges: Edges) -> set[int]:
    return {paper for edge in edges for paper in edge}


def group_by_key(pairs: Iterable[tuple]) -> defaultdict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def reachable(
    adjacency: Mapping[int, set[int]], start: int, max_hops: float = math.inf
) -> set[int]:
    """Return ``start`` and all nodes within ``max_hops`` of it, using breadth-first search."""
    visited, frontier = {start}, {start}
    while frontier and max_hops > 0:
        frontier = {
            neighbour for node in frontier for neighbour in adjacency.get(node, ())
        } - visited
        visited |= frontier
        max_hops -= 1
    return visited


def ranks(edges: Edges, iterations: int) -> dict[int, float]:
    out_degree = Counter(src for src, _ in edges)
    rank = dict.fromkeys(ends(edges), 0.15)
    for _ in range(iterations):
        contributions = dict.fromkeys(rank, 0.0)
        for src, dst in edges:
            contributions[dst] += rank[src] / out_degree[src]
        rank = {paper: 0.15 + 0.85 * total for paper, total in contributions.items()}
    return rank


def components(edges: Edges) -> list[tuple]:
    adjacency = group_by_key([*edges, *((dst, src) for src, dst in edges)])
    rows = {}
    for root in sorted(adjacency):
        if root not in rows:
            component = reachable(adjacency, root)
            rows.update({paper: (paper, root, len(component)) for paper in component})
    return list(rows.values())


def strongly_connected_components(edges: Edges) -> list[tuple]:
    references = group_by_key(edges)
    citers = group_by_key((dst, src) for src, dst in edges)
    rows = {}
    for root in sorted(ends(edges)):
        if root not in rows:
            descendants = reachable(references, root)
            if citers[root] & descendants:
                component = descendants & reachable(citers, root)
                rows.update(
                    {
                        paper: (paper, root, len(component), descendants == component)
                        for paper in component
                    }
                )
    return list(rows.values())


def modularity(edges: Edges, community: Mapping[int, int]) -> float:
    links = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    n_internal_links = sum(community[a] == community[b] for a, b in links)
    degrees = Counter(community[paper] for link in links for paper in link)
    return n_internal_links / len(links) - sum(
        (degree / (2 * len(links))) ** 2 for degree in degrees.values()
    )


def simrank(
    pairs: Iterable[tuple[int, int]], decay: float, iterations: int
) -> tuple[dict[int, int], np.ndarray]:
    """Return a paper-to-index mapping and the SimRank similarity matrix with its diagonal set to zero."""
    index = {paper: i for i, paper in enumerate(ends(list(pairs)))}
    transition = np.zeros((len(index), len(index)), np.float32)
    similarity = np.eye(len(index), dtype=np.float32)
    for src, dst in pairs:
        transition[index[dst], index[src]] = 1
    transition /= np.maximum(transition.sum(axis=1, keepdims=True), 1)
    for _ in range(iterations):
        similarity = decay * transition @ similarity @ transition.T
        np.fill_diagonal(similarity, 1)
    return index, similarity - np.eye(len(index))


def cosines(entries: Iterable[tuple]) -> dict[object, Counter]:
    """Return each id's positive cosine similarities to other ids, given ``(id, feature, weight)`` rows."""
    entries = [entry for entry in entries if entry[2] > 0]
    sq_norms, scores = Counter(), defaultdict(Counter)
    for item, _, weight in entries:
        sq_norms[item] += weight**2
    index = group_by_key(
        (feature, (item, weight / math.sqrt(sq_norms[item])))
        for item, feature, weight in entries
    )
    for postings in index.values():
        for item, weight in postings:
            scores[item].update(
                {
                    other: weight * other_weight
                    for other, other_weight in postings
                    if other != item
                }
            )
    return scores


def count_popularity_hits(
    train_pairs: Iterable[tuple], test_pairs: set[tuple], k: int
) -> int:
    """Count hits in ``test_pairs`` for a baseline that recommends each user's ``k`` most popular unseen papers."""
    history = group_by_key(train_pairs)
    popularity = Counter(paper for papers in history.values() for paper in papers)
    ranked = sorted(popularity, key=lambda paper: (-popularity[paper], paper))
    recs = {
        user: [paper for paper in ranked[: k + len(seen)] if paper not in seen][:k]
        for user, seen in history.items()
    }
    return sum(
        (user, paper) in test_pairs for user, papers in recs.items() for paper in papers
    )


def patterns(citations: Edges) -> list[tuple]:
    """Return ``(from_id, to_id, n_triangles, n_diamonds)`` rows by counting two-hop paths over distinct citations."""
    references = group_by_key(citations)
    path_counts = Counter(
        (src, end)
        for src, dst in citations
        for end in references.get(dst, ())
        if end != src
    )
    rows = [
        (src, end, n * (end in references[src]), n * (n - 1) // 2)
        for (src, end), n in path_counts.items()
    ]
    return [row for row in rows if any(row[2:])]
