"""Small bibliographic test datasets. All rows, including the corrupted text, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.plans import defaults
from citeloom.sources.tables import SCHEMAS, table_path

CUTOFF = datetime.fromisoformat(defaults.CUTOFF).replace(tzinfo=timezone.utc)

HOT_PAPER = 7
PAPER_IDS = [*range(1, 56), 0, -3, 2**40, 2**62]
UNCATALOGUED = [900, 901, 902]

WORDS = (
    "deep learning Deep LEARNING graph search the of rank index web (3D) it's C++ UTF-8 42 a1b x_y -- ### a###b "
    "Müller naïve e\u0301tude İstanbul \u212aelvin straße ΣΟΦΟΣ 深度 a😀b a～b deep\xa0net a\x0bb a,b"
).split(" ") + [f"topic{letter}" for letter in "abcdefghijklmnop"]

REQUESTS = [
    *(
        None,
        "",
        ",",
        "deep",
        "deep,learning",
        "learning,deep,deep",
        "Deep",
        " deep",
        "deep,,graph",
        "unknown",
    ),
    *("deep,unknown", "graph,search", "deep,learning,graph", "web", "rank,web,index"),
]

IMPORT_LINES = {
    "edges": [
        *(
            "1 2",
            "1 2",
            " 001\t2 \r",
            "3 3",
            "4 5 extra",
            "# 1 2",
            " # 1 2",
            "",
            " \t",
            "6",
            "1,2",
            "x 2",
            "-1 2",
        ),
        *("1 2x", "9" * 18 + " 1", "9" * 19 + " 1", "١ 2", "7\x0b8", "7\xa08"),
    ],
    "adjacency": [
        "1 2 3 2",
        "1 3",
        "4",
        "4 ",
        " 5\t5\r",
        "",
        "6 7 x",
        "x",
        "# 1 2",
        "8 " + "9" * 19,
        "08 09",
    ],
    "abstracts": [
        *(
            "1###Deep text",
            "1###Deep text",
            " 2 ### a###b \r",
            "3###",
            "3####x",
            "###x",
            "4##x",
            "x###y",
            "",
            "!!",
        ),
        *("5###Müller\xa0", "9" * 19 + "###big", "A-1 \u212a Two_Words"),
    ],
    "index": [
        *(
            "deep###1,2",
            "deep###2,3\r",
            "(deep,List(4, 01))",
            "a,b###5",
            "(a,List(1)),List(2))",
            "x###y###6",
            " p###1",
        ),
        *(
            "x####7",
            "(t###1,List(8))",
            "###1",
            "(,List(1))",
            "t###",
            "t###1,",
            "t###1, 2",
            "(t,List(1,2))",
            "",
        ),
        *("(t,List())", "t###" + "9" * 19, "long###" + ",".join(map(str, range(5000)))),
    ],
}


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write Parquet tables and return their directory. Omitted tables are empty; short rows are null-padded."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), table_path(str(data_dir), name)
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, name), columns=list(columns)
        ).to_pylist()
    ]


def read_output_lines(directory: Path) -> list[str]:
    """Read the lines of all part files under a directory, in file order."""
    return [
        line
        for part in sorted(directory.rglob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def random_graph(seed: int, n_papers: int, n_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(n_papers), rng.randrange(n_papers)) for _ in range(n_edges)]


class _SkewedRandom(random.Random):
    """Random generator with a hot key in about a third of the rows and frequent boundary timestamps."""

    def paper(self) -> int:
        return self.choice(
            [HOT_PAPER, self.choice(PAPER_IDS + UNCATALOGUED), self.choice(PAPER_IDS)]
        )

    def reader(self) -> int:
        return self.choice([1, self.randrange(6), self.randrange(60)])

    def moment(self) -> datetime:
        days = self.choice([-90, -2, -1, 0, 0, 30])
        minutes = self.choice([-30, -15, 0, 0, 15, 30, 45])
        return CUTOFF + timedelta(
            days=days, minutes=minutes, microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def text(self) -> str:
        words = self.choices(WORDS, k=self.choice([0, 1, 3, 5, 8, 30])) + self.choice(
            [[], ["deep learning"] * 3]
        )
        return "".join(word + self.choice("     \t\n\r\f") for word in words)

    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_dirty_dump(rng: _SkewedRandom) -> list[tuple]:
    keys = [
        *defaults.HISTORY_KEYS,
        "",
        " key1",
        "KEY1",
        "a#indexb",
        *(f"key{number}" for number in range(45, 62)),
    ]
    line_factories = [
        *[lambda: "#index" + rng.choice(keys)] * 3,
        *[
            lambda: "#%"
            + rng.choice([rng.choice(keys), rng.choice(keys), "key7", "nowhere"])
        ]
        * 7,
        *[lambda: "#!" + rng.text().replace("\n", " ")] * 2,
        lambda: rng.choice(
            ["", " ", "goes on", "  # indented", "#", "#x unknown", "#inde", "# "]
        ),
        lambda: rng.choice(["", "deep learning goes on"]),
        lambda: "#*" + rng.choice(["", " Padded", "\tTabbed", "Title 50"]),
        lambda: "#t"
        + rng.choice(["1999", " 2001", "0042", "99", "20011", "", "n/a", "١٩٩٩"]),
        lambda: rng.choice(["#c", "#cVenue", "#citation 3", "#@", "#@A. Author"]),
    ]
    lines = [
        (
            file_id,
            line_no,
            rng.choice(line_factories)() + rng.choice(["", "", " ", "\r", "\t\x0b"]),
        )
        for file_id, length in {2: 150, 10: 300, 11: 2, 2**40: 60}.items()
        for line_no in range(1, length + 1)
    ]
    return rng.sample(lines, len(lines))


def generate_duplicate_tables() -> dict[str, list[tuple]]:
    """Generate one distinct row per table, repeated in tables that allow duplicates."""
    rows_to_duplicate = {
        "abstracts": (1, "deep learning", CUTOFF),
        "citations": (1, 6, CUTOFF),
        "term_postings": ("deep", 1),
        "keyword_requests": (1, 1, "deep", CUTOFF),
        "reading_log": (1, 1, CUTOFF - timedelta(hours=1), CUTOFF),
        "citation_crawls": (1, None, CUTOFF),
        "shown_lists": (5, 1, 1),
    }
    return {
        "papers": [(1, "key1")],
        "dump_lines": [(1, 1, "#indexkey1")],
        "import_lines": [(1, "edges", "")],
        **{name: [row] * 3 for name, row in rows_to_duplicate.items()},
    }


def generate_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, covering each data quality issue the tables may contain."""
    rng = _SkewedRandom(seed)
    papers = [
        (
            paper,
            f"key{paper}",
            rng.or_null(rng.choice(["", f"Title {paper}"])),
            rng.or_null(["A. Author", None]),
            rng.or_null(rng.choice([0, 1999, 2001, 2010, 9999])),
            rng.or_null("Venue"),
            rng.or_null(
                rng.choice(
                    ["deep learning", "deep learning", "Deep Learning", "graphs", ""]
                )
            ),
            rng.or_null(
                [
                    rng.or_null(rng.choice(["", " Deep Nets ", *WORDS]))
                    for _ in range(rng.randrange(4))
                ]
            ),
        )
        for paper in PAPER_IDS
    ]
    citations = [
        (rng.paper(), rng.or_null(rng.paper()), rng.moment()) for _ in range(420)
    ]
    citations += [
        (*pair, rng.moment())
        for pair in [(910, 910), (911, 912), (912, 911), (913, None), (1, 6)]
    ]
    citations += [
        (src, dst, rng.moment())
        for src in range(30, 48)
        for dst in rng.sample([1, 6, 7, 8, 9], 4)
    ]
    reads = [(rng.reader(), rng.or_null(rng.paper()), rng.moment()) for _ in range(170)]
    reads += [
        (70, None, rng.moment()),
        (71, 913, rng.moment()),
        (72, 910, rng.moment()),
    ]
    delays = [
        timedelta(0),
        timedelta(hours=-1),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
    ]
    terms = [
        "deep",
        "deep",
        "deep",
        "learning",
        "learning",
        "Deep",
        "graph",
        "search",
        "web",
        "",
    ]
    lines = [(layout, line) for layout, lines in IMPORT_LINES.items() for line in lines]
    rows_to_duplicate = {
        "abstracts": [
            (rng.paper(), rng.or_null(rng.text()), rng.moment()) for _ in range(130)
        ]
        + [
            (paper, text, rng.moment())
            for paper, text in [(1, "graph rank"), (6, None), (6, "Web of \u212a İ")]
        ],
        "citations": citations,
        "term_postings": [(rng.choice(terms), rng.paper()) for _ in range(330)]
        + [("rare", 913)],
        "keyword_requests": [
            (row_id, rng.or_null(rng.reader()), rng.choice(REQUESTS), rng.moment())
            for row_id in range(80)
        ],
        "reading_log": [(*read, read[-1] + rng.choice(delays)) for read in reads],
        "citation_crawls": [
            (
                rng.paper(),
                rng.or_null(rng.choice([0, 1, 5, 5, rng.randrange(10**10)])),
                rng.moment(),
            )
            for _ in range(150)
        ],
        "shown_lists": [
            (
                list_id,
                2 * position + 1,
                rng.paper(),
                rng.choice([None, "deep"]),
                rng.or_null(rng.reader()),
                relevant,
            )
            for list_id, length in enumerate([1, 2, 5, 5, 8, 8, 8, 8, 8, 20, 70])
            for position, relevant in enumerate(
                rng.choices([True, False, None], k=length)
            )
        ],
    }
    return {
        "papers": papers,
        "dump_lines": _generate_dirty_dump(rng),
        "import_lines": [(row_id, *line) for row_id, line in enumerate(lines)],
        "outside_terms": [
            ("the", 50_000_000),
            ("of", 60_000_000),
            ("deep", 1000),
            ("graph", 0),
            ("web", -5),
        ],
        **{name: rng.with_repeats(rows) for name, rows in rows_to_duplicate.items()},
    }
