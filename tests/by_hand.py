"""Plain Python reference implementations of the exact queries, used to cross-check their SQL on a small dataset."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, namedtuple
from datetime import timedelta
from itertools import combinations, permutations
from statistics import fmean

import pyarrow.parquet as pq

from citeloom.plans.defaults import HISTORY, HISTORY_KEYS, KEYWORDS, PAPER_ID
from citeloom.sources.tables import table_path
from tests import brute_force
from tests.brute_force import group_by_key, terms
from tests.samples import CUTOFF

SPACE = " \t\n\x0b\f\r"

Record = namedtuple(
    "Record", "file_id line_no key title authors year venue refs abstract"
)


def count_pairs(pairs):
    return [(*pair, n) for pair, n in Counter(pairs).items()]


def best(scores, k):
    """Return ``(rk, item, score)`` for the top ``k`` scores, breaking ties by ascending item."""
    ranked = sorted(scores, key=lambda item: (-round(scores[item], 9), item))
    return [(rk, item, scores[item]) for rk, item in enumerate(ranked[:k], start=1)]


def tokens(text):
    return [token.lower() for token in re.findall("[A-Za-z0-9_-]+", text or "")]


def term_statistics(texts):
    """Return term frequencies per paper, document frequencies (counted in rows), and TF-IDF weights per paper."""
    tf = defaultdict(Counter)
    df = Counter(term for _, text in texts for term in set(terms(text)))
    for paper, text in texts:
        tf[paper].update(terms(text))
    return (
        tf,
        df,
        {
            doc: {
                term: n * math.log10(len(texts) / df[term])
                for term, n in tf[doc].items()
            }
            for doc in tf
        },
    )


def keyword_pairs(texts):
    return {
        (term, paper)
        for paper, weights in term_statistics(texts)[2].items()
        for _, term, _ in best(weights, 10)
    }


def filter_shared_terms(postings):
    return {
        (term, paper)
        for term, papers in group_by_key(postings).items()
        if len(papers) > 1
        for paper in papers
    }


def matches(postings, keywords):
    index = group_by_key(postings)
    return set.intersection(
        *[index[word] for word in (keywords or "").split(",") if word in index]
        or [set()]
    )


def subgraph_ranks(edges, papers):
    subgraph = [edge for edge in edges if papers.issuperset(edge)]
    return dict.fromkeys(papers & brute_force.ends(edges), 0.15) | brute_force.ranks(
        subgraph, 50
    )


def supported(edges, history, threshold=3, unread=False):
    direct_refs = {dst for src, dst in edges if src in history}
    support = Counter(
        dst
        for src, dst in edges
        if src in direct_refs and not (unread and dst in history)
    )
    rows = [
        (paper, float(paper in direct_refs), float(n))
        for _, paper, n in best(support, None)
    ]
    return [row for row in rows if row[1] + row[2] >= threshold]


def numbered(rows, k):
    return [(rk, *row) for rk, row in enumerate(rows[:k], start=1)]


def rank_by_citations(counts):
    order = sorted(range(len(counts)), key=lambda i: -counts[i])
    return [order.index(i) for i in range(len(counts))]


class ReferenceQueries:
    """Implements each query as a method of the same name. ``results`` returns the actual rows of sampling queries."""

    def __init__(self, data_dir: str, results):
        self.data_dir, self.results = data_dir, results
        self.papers = {row.paper_id: row for row in self.table("papers")}
        self.edges = brute_force.resolved_edges(
            row[:2] for row in self.table("citations")
        )
        self.pairs = {(src, dst) for src, dst in self.edges if src != dst}
        self.references, self.n_citers = group_by_key(self.pairs), Counter(
            dst for _, dst in self.pairs
        )
        self.texts = [row[:2] for row in self.table("abstracts")]
        self.postings, self.requests = set(self.table("term_postings")), set(
            self.table("keyword_requests")
        )
        self.reads = [
            read for read in self.table("reading_log") if read.paper_id is not None
        ]
        self.histories = group_by_key(read[:2] for read in self.reads)
        crawls = sorted(
            row[::-1]
            for row in self.table("citation_crawls")
            if row.cited_count is not None
        )
        self.newest = {
            paper: (count, crawled_at) for crawled_at, count, paper in crawls
        }
        self.cited = Counter(
            {paper: count for paper, (count, _) in self.newest.items()}
        )
        self.lines = [
            (*position, line.rstrip(SPACE))
            for *position, line in sorted(self.table("dump_lines"))
        ]
        self.tags = [
            tag.groups()
            for *_, line in self.lines
            if (tag := re.fullmatch("(?s)(#index|#%)(.+)", line))
        ]
        self.ids = {
            key: n
            for n, key in enumerate(dict.fromkeys(key for _, key in self.tags), start=1)
        }

    def table(self, name):
        rows = pq.read_table(table_path(self.data_dir, name))
        row_type = namedtuple(name, rows.column_names)
        return [row_type(**row) for row in rows.to_pylist()]

    # Dump parsing

    def dump_records(self):
        for file_id, lines in group_by_key(
            (line[0], line[1:]) for line in self.lines
        ).items():
            index_line_nos = [
                line_no for line_no, line in sorted(lines) if line.startswith("#index")
            ]
            parts = "".join(f"\n{line}" for _, line in sorted(lines)).split("\n#index")
            for line_no, header, body in zip(index_line_nos, parts, parts[1:]):
                metadata = (
                    ["", *re.findall(f"\n#[{tag}] *(.*)", header)][-1] or None
                    for tag in "*@tc"
                )
                title, authors, year, venue = metadata
                year = int(year) if re.fullmatch("[0-9]{4}", year or "") else None
                texts = re.findall(r"(?s)\n#!(.*?)(?=\n#|\Z)", body)
                abstract = texts[-1].replace("\n", " ").rstrip(SPACE) if texts else None
                if key := body.partition("\n")[0]:
                    refs = re.findall("\n#%(.+)", body)
                    yield Record(
                        file_id,
                        line_no,
                        key,
                        title,
                        authors,
                        year,
                        venue,
                        refs,
                        abstract,
                    )

    def _latest(self):
        return {record.key: record for record in self.dump_records()}

    def dump_id_dictionary(self):
        return [
            (key, n, self.tags.count(("#index", key)), self.tags.count(("#%", key)))
            for key, n in self.ids.items()
        ]

    def dump_relabel(self):
        relabeled = {tag + key: f"{tag}{self.ids[key]}" for tag, key in self.tags}
        return [
            (*pos, relabeled.get(line, line))
            for *pos, line in self.lines
            if not re.match("#[@tc]", line)
        ]

    def dump_abstracts(self):
        return [
            (*rec[:2], self.ids[rec.key], rec.abstract)
            for rec in self.dump_records()
            if rec.abstract is not None
        ]

    def dump_adjacency(self):
        return [
            (*rec[:2], self.ids[rec.key], [self.ids[ref] for ref in rec.refs])
            for rec in self.dump_records()
        ]

    def dump_validation(self):
        seen_keys, current_keys = set(), {}
        for file_id, line_no, line in self.lines:
            tag, value = re.match("(?s)(#index|#[%!t]|)(.*)", line).groups()
            defects = {
                "orphan": tag in ("#%", "#!") and file_id not in current_keys,
                "empty_key": line == "#index",
                "repeated_key": tag == "#index" and value in seen_keys,
                "empty_reference": line == "#%",
                "self_reference": tag == "#%" and value == current_keys.get(file_id),
                "unknown_reference": tag == "#%" and ("#index", value) not in self.tags,
                "bad_year": tag == "#t" and not re.fullmatch(" *([0-9]{4})?", value),
            }
            yield from [
                (file_id, line_no, defect)
                for defect, applies in defects.items()
                if applies
            ][:1]
            if tag == "#index":
                seen_keys.add(value)
                current_keys[file_id] = value

    def dump_to_keyword_recommendation(self):
        index = filter_shared_terms(
            keyword_pairs([row[2:] for row in self.dump_abstracts()])
        )
        edges = [(src, dst) for *_, src, dsts in self.dump_adjacency() for dst in dsts]
        ranks = subgraph_ranks(edges, matches(index, KEYWORDS))
        return [
            (paper, key, ranks[paper])
            for key, paper in self.ids.items()
            if paper in ranks
        ]

    def dump_to_history_recommendation(self):
        return supported(
            [
                (record.key, ref)
                for record in self.dump_records()
                for ref in record.refs
            ],
            HISTORY_KEYS,
        )

    def stream_dump_ingest(self):
        n_records = Counter(record.key for record in self.dump_records())
        return [
            (key, n_records[key], *r[:2], r.refs, r.abstract is not None)
            for key, r in self._latest().items()
        ]

    # Stored tables

    def id_dictionary_extend(self):
        existing_ids = {
            paper.paper_key: paper.paper_id for paper in self.papers.values()
        }
        new_ids = enumerate(
            (key for key in self.ids if key not in existing_ids),
            start=max(self.papers) + 1,
        )
        return [(*entry, False) for entry in existing_ids.items()] + [
            (key, paper, True) for paper, key in new_ids
        ]

    def catalog_upsert(self):
        incoming = {
            key: (record.title, record.year, record.venue)
            for key, record in self._latest().items()
        }
        stored = {
            paper.paper_key: (paper.title, paper.pub_year, paper.venue)
            for paper in self.papers.values()
        }
        for key, paper, is_new in self.id_dictionary_extend():
            old, new = (side.get(key, (None,) * 3) for side in (stored, incoming))
            merged = tuple(
                old_value if new_value is None else new_value
                for old_value, new_value in zip(old, new)
            )
            if key in incoming or not is_new:
                yield key, paper, *merged, (
                    "inserted"
                    if is_new
                    else "unchanged" if merged == old else "updated"
                )

    def citation_graph_merge(self):
        ids = {key: paper for key, paper, _ in self.id_dictionary_extend()}
        incoming_refs = {
            ids[key]: record.refs for key, record in self._latest().items()
        }
        edges = [edge for edge in self.edges if edge[0] not in incoming_refs]
        edges += [
            (src, ids[ref]) for src, refs in incoming_refs.items() for ref in refs
        ]
        return [
            (*edge, "dump" if edge[0] in incoming_refs else "stored")
            for edge in count_pairs(edges)
        ]

    def citation_counts_upsert(self):
        attempts = group_by_key(
            (crawl.paper_id, crawl.crawled_at)
            for crawl in self.table("citation_crawls")
        )
        return [
            (paper, *self.newest.get(paper, (None, None)), max(times))
            for paper, times in attempts.items()
        ]

    def keyword_index_refresh(self):
        initial_texts = [
            row[:2] for row in self.table("abstracts") if row.added_at < CUTOFF
        ]
        old, new = (
            filter_shared_terms(keyword_pairs(texts))
            for texts in (initial_texts, self.texts)
        )
        return [
            (*posting, "added" if posting in new else "removed")
            for posting in old ^ new
        ]

    # Text imports

    def _valid(self, layout):
        number, ws = "[0-9]{1,18}", f"[{SPACE}]"
        patterns = {
            "edges": [f"{ws}*({number}){ws}+({number})(?:{ws}.*)?"],
            "adjacency": [f"{ws}*({number})((?:{ws}+{number})*)"],
            "abstracts": [f"{ws}*({number}){ws}*###(.*)"],
            "index": [
                f"(.+)###({number}(?:,{number})*)",
                rf"\((.+),List\(({number}(?:, {number})*)\)\)",
            ],
        }
        lines = [row for row in self.table("import_lines") if row.layout == layout]
        parsed = (
            (n, re.fullmatch(p, line.rstrip(SPACE), re.S))
            for n, _, line in lines
            for p in patterns[layout]
        )
        return {line_id: match.groups() for line_id, match in parsed if match}

    def edge_list_load(self):
        return count_pairs(
            (int(src), int(dst)) for src, dst in self._valid("edges").values()
        )

    def adjacency_load(self):
        return count_pairs(
            (int(src), int(dst))
            for src, dsts in self._valid("adjacency").values()
            for dst in dsts.split()
        )

    def abstract_lines_load(self):
        return [(int(paper), text) for paper, text in self._valid("abstracts").values()]

    def term_index_load(self):
        return {
            (term, int(paper))
            for term, papers in self._valid("index").values()
            for paper in papers.split(",")
        }

    def job_input_validation(self):
        for layout, rows in group_by_key(
            (row.layout, row) for row in self.table("import_lines")
        ).items():
            skipped = {
                n
                for n, _, line in rows
                if not line.strip(SPACE) or (layout == "edges" and line[0] == "#")
            }
            valid = self._valid(layout).keys()
            malformed = {row.line_id for row in rows} - skipped - valid
            yield layout, len(rows), len(skipped), len(valid), len(malformed), min(
                malformed, default=None
            ), bool(valid)

    def abstract_token_lists(self):
        lines = [
            row.line
            for row in self.table("import_lines")
            if row.layout == "abstracts" and tokens(row.line)
        ]
        return [
            (re.search("[A-Za-z0-9_-]+", line)[0], tokens(line)[1:]) for line in lines
        ]

    # Text corpus

    @staticmethod
    def _smoothed(documents):
        counts = count_pairs(
            (paper, token) for paper, doc_tokens in documents for token in doc_tokens
        )
        df = Counter(token for _, token, _ in counts)
        idf = {
            token: math.log10((len(documents) + 1) / (n + 1)) for token, n in df.items()
        }
        return [
            (paper, token, tf, df[token], idf[token], tf * idf[token])
            for paper, token, tf in counts
        ]

    def text_corpus_exploration(self):
        documents = self.abstract_token_lists()
        vocabulary = {token for _, doc_tokens in documents for token in doc_tokens}
        return [
            (*row[:4], row[5], len(documents), len(vocabulary))
            for row in self._smoothed(documents)
        ]

    def smoothed_tfidf(self):
        return self._smoothed([(paper, tokens(text)) for paper, text in self.texts])

    def term_statistics_sql(self):
        postings = group_by_key(
            (token, (tf, paper)) for paper, token, tf, *_ in self.smoothed_tfidf()
        )
        return [
            (token, len(rows), sum(tf for tf, _ in rows), max(rows)[0])
            for token, rows in postings.items()
        ]

    def abstract_lookup(self):
        return [
            (paper, ts, tokens(text))
            for paper, text, ts in self.table("abstracts")
            if paper == PAPER_ID
        ]

    def corpus_summary(self):
        (tf, df, _), lengths = term_statistics(self.texts), [
            len(terms(text)) for _, text in self.texts
        ]
        return [
            (
                len(lengths),
                len(tf),
                lengths.count(0),
                sum(lengths),
                len(df),
                list(df.values()).count(1),
            )
        ]

    def stream_document_frequencies(self):
        tf, df, _ = term_statistics(self.texts)
        totals = sum(tf.values(), Counter())
        return [
            (term, n, totals[term], math.log10(len(self.texts) / n))
            for term, n in df.items()
        ]

    def paper_keywords(self):
        tf, df, weights = term_statistics(self.texts)
        return [
            (doc, rk, t, tf[doc][t], df[t], score)
            for doc in tf
            for rk, t, score in best(weights[doc], 10)
        ]

    def keyword_index_build(self):
        return [
            (term, len(ids), sorted(ids))
            for term, ids in group_by_key(
                filter_shared_terms(keyword_pairs(self.texts))
            ).items()
        ]

    def keyword_popularity(self):
        (tf, df, _), index = term_statistics(self.texts), group_by_key(
            keyword_pairs(self.texts)
        )
        top_terms = best({term: len(papers) for term, papers in index.items()}, 20)
        return [
            (rk, term, n, df[term], fmean(tf[paper][term] for paper in index[term]))
            for rk, term, n in top_terms
        ]

    def outside_idf_keywords(self):
        external_counts = Counter(dict(self.table("outside_terms")))
        for paper, tf in term_statistics(self.texts)[0].items():
            scores = {
                term: n * math.log10(50_000_000 / max(external_counts[term], 1))
                for term, n in tf.items()
            }
            yield from ((paper, *row) for row in best(scores, 10))

    def author_keyword_index(self):
        phrases = [
            (phrase, paper)
            for paper, row in self.papers.items()
            for phrase in row.author_keywords or []
        ]
        authored = {(t, paper) for phrase, paper in phrases for t in terms(phrase)}
        extracted = keyword_pairs(self.texts)
        origins = {
            (True, True): "both",
            (True, False): "author",
            (False, True): "abstract",
        }
        return [
            (*row, origins[row in authored, row in extracted])
            for row in filter_shared_terms(authored | extracted)
        ]

    def content_recommendation(self):
        weights = term_statistics(self.texts)[2]
        weights["profile"] = sum(
            (Counter(weights.pop(paper, {})) for paper in HISTORY), Counter()
        )
        entries = [
            (paper, *entry)
            for paper, vector in weights.items()
            for entry in vector.items()
        ]
        return best(brute_force.cosines(entries)["profile"], 5)

    # Citation graph

    def citation_rank(self):
        return brute_force.ranks(self.edges, 50).items()

    def field_classics(self):
        fields = group_by_key(
            (paper.field, paper.paper_id)
            for paper in self.papers.values()
            if paper.field is not None
        )
        for field, members in fields.items():
            for rk, paper, rank in best(subgraph_ranks(self.edges, members), 8):
                yield field, rk, paper, rank, self.papers[paper].title, self.papers[
                    paper
                ].pub_year

    def paper_degrees(self):
        out_degree, in_degree = map(Counter, zip(*self.edges))
        return [
            (paper, out_degree[paper], in_degree[paper], self.n_citers[paper])
            for paper in out_degree | in_degree
        ]

    def citer_messages(self):
        for paper in brute_force.ends(self.edges):
            messages = [self.cited[src] for src, dst in self.edges if dst == paper]
            yield paper, self.cited[paper], len(messages), sum(messages), max(
                messages, default=None
            )

    def citation_graph_audit(self):
        n_rows = len(self.table("citations"))
        pairs = set(self.edges)
        edge_years = [
            [self.papers[v].pub_year for v in pair]
            for pair in pairs
            if self.papers.keys() >= set(pair)
        ]
        n_future = sum(
            None not in years and years[1] > years[0] for years in edge_years
        )
        n_mutual = sum(pair[::-1] in pairs for pair in self.pairs)
        counts = (
            n_rows,
            n_rows - len(self.edges),
            len(pairs),
            len(self.edges) - len(pairs),
            len(pairs - self.pairs),
        )
        return [(*counts, n_mutual, len(pairs) - len(edge_years), n_future)]

    def stream_citation_counts(self):
        in_degree = Counter(dst for _, dst in self.edges)
        times = group_by_key(row[1:] for row in self.table("citations"))
        return [
            (dst, n, self.n_citers[dst], min(times[dst]), max(times[dst]))
            for dst, n in in_degree.items()
        ]

    def cocited_papers(self):
        cocitations = count_pairs(
            pair for refs in self.references.values() for pair in permutations(refs, 2)
        )
        counts_by_paper = group_by_key((row[0], row[1:]) for row in cocitations)
        return [
            (paper, *row)
            for paper, counts in counts_by_paper.items()
            for row in best(dict(counts), 5)
        ]

    def frequent_reference_sets(self):
        ref_lists = map(sorted, self.references.values())
        support = Counter(
            itemset
            for refs in ref_lists
            for size in (2, 3)
            for itemset in combinations(refs, size)
        )
        return [(list(itemset), n) for itemset, n in support.items() if n >= 10]

    def stream_pattern_detection(self):
        paths = count_pairs(
            (src, dst)
            for src, mid in self.pairs
            for dst in self.references.get(mid, ())
            if dst != src
        )
        motif_counts = [
            (src, dst, m * ((src, dst) in self.pairs), math.comb(m, 2))
            for src, dst, m in paths
        ]
        return [row for row in motif_counts if any(row[2:])]

    # Keyword-based recommendations

    def _described(self, paper):
        row = self.papers.get(paper)
        return row and row.title, row and row.pub_year, self.cited[paper]

    def _answers(self, is_excluded):
        all_papers = brute_force.ends(self.edges)
        ranks = {}
        for request in self.requests:
            if (words := request.keywords) not in ranks:
                ranks[words] = subgraph_ranks(
                    self.edges, matches(self.postings, words) if words else all_papers
                )
            candidates = {
                paper: rank
                for paper, rank in ranks[words].items()
                if not is_excluded(request, paper)
            }
            yield from ((request.request_id, *row) for row in best(candidates, 8))

    def keyword_recommendation(self):
        return subgraph_ranks(self.edges, matches(self.postings, KEYWORDS)).items()

    def keyword_subgraph(self):
        matched_papers = matches(self.postings, KEYWORDS)
        subgraph = [edge for edge in self.edges if matched_papers.issuperset(edge)]
        return [
            (src, dst, n, n / sum(node == src for node, _ in subgraph))
            for src, dst, n in count_pairs(subgraph)
        ]

    def keyword_reading_list(self):
        ranks = subgraph_ranks(
            self.edges,
            matches(filter_shared_terms(keyword_pairs(self.texts)), KEYWORDS),
        )
        return [(*row, *self._described(row[1])) for row in best(ranks, 8)]

    def request_match_counts(self):
        for request in self.requests:
            words = set((request.keywords or "").split(",")) - {""}
            indexed_words = words & {term for term, _ in self.postings}
            n_matches = (
                len(matches(self.postings, ",".join(indexed_words)))
                if indexed_words
                else 0
            )
            yield request.request_id, len(words), len(
                indexed_words
            ), n_matches, n_matches * (indexed_words == words)

    def request_recommendations(self):
        return self._answers(lambda request, paper: False)

    def keyword_and_history_recommendations(self):
        times = group_by_key((read[:2], read.read_at) for read in self.reads)
        return self._answers(
            lambda request, paper: any(
                ts < request.asked_at for ts in times[request.reader_id, paper]
            )
        )

    def stream_request_answers(self):
        for request in (request for request in self.requests if request.keywords):
            counts = {
                paper: self.cited[paper]
                for paper in matches(self.postings, request.keywords)
            }
            yield from ((request.request_id, *row) for row in best(counts, 8))

    # History-based recommendations

    def history_recommendation(self):
        return supported(self.edges, HISTORY)

    def history_reading_list(self):
        return [
            (*row, *self._described(row[1]))
            for row in numbered(supported(self.edges, HISTORY, unread=True), 5)
        ]

    def reversed_history_recommendation(self):
        return supported([edge[::-1] for edge in self.edges], HISTORY)

    def reversed_pattern_recommendation(self):
        motifs = group_by_key(
            (row[0], row)
            for row in self.stream_pattern_detection()
            if row[1] in HISTORY
        )
        return [
            (paper, *map(sum, list(zip(*rows))[2:]))
            for paper, rows in motifs.items()
            if paper not in HISTORY
        ]

    def personalized_rank(self):
        out_degree, ranks = Counter(src for src, _ in self.edges), Counter()
        for _ in range(51):
            prev_ranks, ranks = ranks, Counter(dict.fromkeys(HISTORY, 0.15))
            for src, dst in self.edges:
                ranks[dst] += 0.85 * prev_ranks[src] / out_degree[src]
        return [
            (paper, rank)
            for paper, rank in ranks.items()
            if rank and paper not in HISTORY
        ]

    def citation_lineage(self):
        for direction, pairs in (
            ("source", self.pairs),
            ("follower", [pair[::-1] for pair in self.pairs]),
        ):
            visited, hops = set(HISTORY), 0
            while frontier := {dst for src, dst in pairs if src in visited} - visited:
                visited, hops = visited | frontier, hops + 1
                yield from ((direction, paper, hops) for paper in frontier)

    def _lists(self, histories, unread=False):
        candidates = {
            reader: supported(self.edges, history, unread=unread)
            for reader, history in histories.items()
        }
        return [
            (reader, *row)
            for reader, rows in candidates.items()
            for row in numbered(rows, 5)
        ]

    def reader_recommendations(self):
        return self._lists(self.histories)

    def stream_reader_recommendations(self):
        return self._lists(self.histories, unread=True)

    def reader_unread_recommendations(self):
        return [
            (reader, *row)
            for reader, ids in self.histories.items()
            for row in supported(self.edges, ids, 2, True)
        ]

    def _closing_patterns(self, count_index):
        motif_counts = self.stream_pattern_detection()
        totals = Counter()
        for reader, history in self.histories.items():
            for row in motif_counts:
                totals[reader, row[1]] += row[count_index] * (
                    row[0] in history and row[1] not in history
                )
        return [(*pair, n) for pair, n in totals.items() if n]

    def triangle_recommendations(self):
        return self._closing_patterns(2)

    def diamond_recommendations(self):
        return self._closing_patterns(3)

    def cold_start_recommendations(self):
        for reader in {
            row.reader_id for row in [*self.table("reading_log"), *self.requests]
        } - {None}:
            history = self.histories.get(reader, ())
            if not supported(self.edges, history):
                unread = {
                    paper: n
                    for paper, n in self.n_citers.items()
                    if paper not in history
                }
                yield from ((reader, *row) for row in best(unread, 5))

    def stream_reading_histories(self):
        read_times = group_by_key((read[:2], read.read_at) for read in self.reads)
        return [
            (*pair, len(times), min(times), max(times))
            for pair, times in read_times.items()
        ]

    def stream_weekly_reads(self):
        on_time = [
            read
            for read in self.reads
            if read.logged_at - read.read_at <= timedelta(hours=24)
        ]
        weeks = group_by_key(
            (read.read_at.date() - timedelta(read.read_at.weekday()), read[:2])
            for read in on_time
        )
        return [
            (week, *row)
            for week, reads in weeks.items()
            for row in best(Counter(paper for _, paper in reads), 5)
        ]

    def stream_request_follow_ups(self):
        for request_id, reader, _, asked_at in (
            request for request in self.requests if request.reader_id is not None
        ):
            delays = sorted(
                (read.read_at - asked_at, read.paper_id)
                for read in self.reads
                if read.reader_id == reader
            )
            papers = [
                paper
                for delay, paper in delays
                if timedelta(0) <= delay <= timedelta(minutes=30)
            ]
            yield request_id, reader, len(set(papers)), next(iter(papers), None)

    # Recommendation evaluation

    def _measures(self, papers):
        """Return the list length, inversion count, mean rank distance, top paper and its citation count."""
        counts = [self.cited[paper] for paper in papers]
        distance = fmean(
            abs(old - new) for old, new in enumerate(rank_by_citations(counts))
        )
        return (
            len(counts),
            sum(a < b for a, b in combinations(counts, 2)),
            distance,
            papers[0],
            counts[0],
        )

    @staticmethod
    def _in_order(entries):
        lists = group_by_key((entry[0], entry[1:3]) for entry in entries)
        return {
            list_id: [paper for _, paper in sorted(rows)]
            for list_id, rows in lists.items()
        }

    def _scored(self, entries):
        return [
            (list_id, *self._measures(papers))
            for list_id, papers in self._in_order(entries).items()
        ]

    def keyword_experiment(self):
        return [
            (*row, self._described(top)[0], n)
            for *row, top, n in self._scored(self.request_recommendations())
        ]

    def history_experiment(self):
        means = {
            reader: fmean(self.cited[paper] for paper in history)
            for reader, history in self.histories.items()
        }
        return [
            (*row, n, means[row[0]])
            for *row, _, n in self._scored(self.reader_recommendations())
        ]

    def list_citation_rerank(self):
        for list_id, papers in self._in_order(self.table("shown_lists")).items():
            counts = [self.cited[paper] for paper in papers]
            for old_rank, new_rank in enumerate(rank_by_citations(counts)):
                yield list_id, old_rank + 1, papers[old_rank], counts[
                    old_rank
                ], new_rank + 1

    def list_rank_quality(self):
        return [(*row, n) for *row, _, n in self._scored(self.table("shown_lists"))]

    def evaluation_summary(self):
        entries = sorted(set(self.table("shown_lists")), key=lambda entry: -entry.rk)
        kinds = {
            entry.list_id: "history" if entry.keywords is None else "keyword"
            for entry in entries
        }
        for kind, rows in group_by_key(
            (kinds[row[0]], row) for row in self.list_rank_quality()
        ).items():
            labels = [
                row.relevant
                for row in entries
                if kinds[row.list_id] == kind and row.relevant is not None
            ]
            yield kind, len(rows), *map(fmean, list(zip(*rows))[2:]), fmean(labels)

    def whole_ranking_agreement(self):
        return [
            self._measures(
                sorted(self.papers, key=lambda paper: (-self.n_citers[paper], paper))
            )[:3]
        ]

    def history_holdout_accuracy(self):
        for reader, history in group_by_key(
            read[:2] for read in self.reads if read.read_at < CUTOFF
        ).items():
            recommended = {
                row[0] for row in supported(self.edges, history, unread=True)[:5]
            }
            if holdout := self.histories[reader] - history:
                n = len(recommended)
                m = len(holdout)
                hits = len(recommended & holdout)
                yield reader, n, m, hits, hits / max(n, 1), hits / m, 2 * hits / (n + m)

    def recommendation_age_profile(self):
        years = {
            paper: row.pub_year
            for paper, row in self.papers.items()
            if row.pub_year is not None
        }
        with_text = {
            paper for paper, text in self.texts if re.search("[A-Za-z]", text or "")
        }
        no_text = Counter(
            year for paper, year in years.items() if paper not in with_text
        )
        recs = Counter(
            years[row[2]] for row in self.reader_recommendations() if row[2] in years
        )
        totals = Counter(years.values()).items()
        return [
            (
                year,
                n,
                no_text[year],
                recs[year],
                n / len(years),
                recs[year] / recs.total(),
            )
            for year, n in totals
        ]

    def sample_keywords(self):
        return [
            (term, len(papers)) for term, papers in group_by_key(self.postings).items()
        ]

    def sampled_keyword_experiment(self):
        ranks = {
            term: subgraph_ranks(self.edges, papers)
            for term, papers in group_by_key(self.postings).items()
        }
        return self._scored(
            (term, *row)
            for term, paper_ranks in ranks.items()
            for row in best(paper_ranks, 8)
        )

    def sample_histories(self):
        sampled = self.results("sample_histories")
        sizes = Counter(
            paper.field for paper in self.papers.values() if paper.field is not None
        )
        expected_sizes = {
            (field, sample_no): min(size, 8)
            for field, size in sizes.items()
            for sample_no in range(1, 6)
        }
        assert Counter(row[:2] for row in set(sampled)) == expected_sizes
        return [
            (self.papers[paper].field, sample_no, paper)
            for _, sample_no, paper in sampled
        ]

    def sampled_history_experiment(self):
        histories = group_by_key(
            (row[:2], row[2]) for row in self.results("sample_histories")
        )
        return [
            (*history_key, *metrics)
            for history_key, *metrics in self._scored(self._lists(histories))
        ]
