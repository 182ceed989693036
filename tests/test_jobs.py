"""End-to-end job tests covering the CLI, text file inputs and reruns."""

from __future__ import annotations

import json
import math
from pathlib import Path

import pytest

from citeloom import cli
from citeloom.operators import by_history, by_keywords, ids, keyword_index
from citeloom.plans import corpus, imports
from citeloom.session import derive_session
from citeloom.sources import inputs, text_files
from tests import stops
from tests.compare import assert_rows, collect_sorted_rows
from tests.samples import read_output_lines

# Synthetic dump: a record count header followed by three records.
DUMP = [
    "3",
    *("#*T one", "#@ a", "#t 1999", "#c V", "#indexA", "#%B", "#%C", "#!deep one", ""),
    *("#*T two", "#t99", "#indexB", "#%", ""),
    *("#*T3", "#indexC", "#%A", "#%A", "#%A", "#!Deep ###third", "continued", ""),
]


def _write_text_file(path: Path, lines: list[str], line_ending: str = "\n") -> Path:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return path


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def dump(tmp_path) -> Path:
    return _write_text_file(tmp_path / "dump.txt", DUMP, "\r\n")


@pytest.fixture
def run(spark, output):
    return lambda *args: cli.main([*map(str, args), "--output", str(output)])


def test_every_command_has_help_text(capsys):
    parser = cli.build_parser()
    for name in cli.discover_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and name in parser.format_help()


def test_query_result_is_previewed_or_saved(spark, odd_dir, output, capsys):
    query = ["abstract_lookup", "--data-dir", odd_dir, "--paper-id", "1"]
    cli.main(query)
    assert "[graph, rank]" in capsys.readouterr().out
    cli.main([*query, "--save-to", str(output)])
    assert ["graph", "rank"] in [
        row.tokens for row in spark.read.parquet(f"{output}/abstract_lookup").collect()
    ]


@pytest.mark.parametrize(
    "schema, complaint",
    [
        ("src bigint, cited bigint", "dst is missing"),
        ("src string, dst int", "src is string"),
    ],
)
def test_invalid_schema_fails_before_writing_output(
    run, table, tmp_path, output, capsys, schema, complaint
):
    table(schema, []).write.parquet(str(tmp_path / "citations"))
    with pytest.raises(SystemExit, match="1"):
        run("rank_graph", "--citations", tmp_path / "citations")
    assert complaint in capsys.readouterr().err and not output.exists()


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    for name in ("10.txt", "2.txt"):
        _write_text_file(tmp_path / name, [name, *DUMP])
    small_split_session = derive_session(
        spark, {"spark.sql.files.maxPartitionBytes": 40}
    )
    files = enumerate((["2.txt", *DUMP], ["10.txt", *DUMP]), start=1)
    expected = [
        (file_id, *numbered_line)
        for file_id, lines in files
        for numbered_line in enumerate(lines, start=1)
    ]
    assert_rows(
        text_files.read_numbered_lines(small_split_session, str(tmp_path)), expected
    )


def test_parse_dump_writes_typed_records(spark, run, dump, output):
    run("parse_dump", "--dump", dump)
    expected = [
        (1, 6, "A", "T one", "a", 1999, "V", ["B", "C"], "deep one"),
        (1, 13, "B", "T two", None, None, None, [], None),
        (
            1,
            17,
            "C",
            "T3",
            None,
            None,
            None,
            ["A", "A", "A"],
            "Deep ###third continued",
        ),
    ]
    assert_rows(spark.read.parquet(f"{output}/records"), expected)


def test_relabel_dump_preserves_line_order_and_overwrites_only_its_own_output(
    run, dump, output
):
    unrelated_file = _write_text_file(output / "notes.txt", ["keep me"])
    _write_text_file(output / "dump" / "part-00099", ["left by a stopped run"])
    run("relabel_dump", "--dump", dump)
    assert "|".join(read_output_lines(output / "dump")) == (
        "3|#*T one|#index1|#%2|#%3|#!deep one||#*T two|#index2|#%||#*T3|#index3|#%1|#%1|#%1|#!Deep ###third|continued|"
    )
    assert read_output_lines(output / "dictionary") == ["A,1", "B,2", "C,3"]
    assert unrelated_file.exists()


def test_validate_dump_writes_defects_and_counts(spark, run, dump, output):
    run("validate_dump", "--dump", dump)
    defects = spark.read.parquet(f"{output}/defects")
    assert_rows(
        defects, [(1, 12, "#t99", "bad_year"), (1, 14, "#%", "empty_reference")]
    )
    assert json.loads((output / "report.json").read_text()) == {
        "bad_year": 1,
        "empty_reference": 1,
    }


def test_jobs_read_upstream_text_output(spark, run, dump, output):
    run("extract_abstracts", "--dump", dump)
    assert sorted(read_output_lines(output / "abstracts")) == [
        "1###deep one",
        "3###Deep ###third continued",
    ]

    run("extract_graph", "--dump", dump)
    assert sorted(read_output_lines(output / "adjacency")) == ["1 2 3", "2", "3 1 1 1"]
    assert sorted(read_output_lines(output / "edges")) == [
        "1 2",
        "1 3",
        "3 1",
        "3 1",
        "3 1",
    ]

    run("build_keyword_index", "--abstracts", output / "abstracts")
    assert read_output_lines(output / "index") == ["deep###1,3"]
    assert read_output_lines(output / "index_tuples") == ["(deep,List(1, 3))"]
    for layout in ("postings", "index", "index_tuples"):
        assert_rows(
            inputs.read_postings(spark, f"{output}/{layout}"),
            [("deep", 1), ("deep", 3)],
        )

    run(
        "recommend_by_keywords",
        "--citations",
        output / "edges",
        "--index",
        output / "index",
        "--keywords",
        "",
    )
    papers, ranks = zip(
        *(line.strip("()").split(",") for line in read_output_lines(output / "ranking"))
    )
    assert papers == ("1", "2", "3") and float(ranks[0]) == pytest.approx(
        0.2775 / (1 - 0.85**2 / 2)
    )

    run("recommend_by_history", "--citations", output / "edges", "--history", 1, 404)
    assert read_output_lines(output / "recommendations") == ["(1,(0.0,3.0))"]


# The malformed lines below are synthetic test data.
@pytest.mark.parametrize(
    "job, good, bad",
    [
        ("load_edge_list", "1 2", {"1,2": "missing_field", "1 x": "bad_id"}),
        ("load_adjacency", "1 2 3", {"1 2 x": "bad_id"}),
        (
            "load_abstract_lines",
            "1###text",
            {"1##text": "missing_separator", "x###text": "bad_id"},
        ),
        (
            "load_term_index",
            "deep###1,2",
            {"deep 1 2": "unknown_form", "(deep,List(1,2))": "bad_id"},
        ),
    ],
)
def test_malformed_lines_are_quarantined_with_a_reason(
    spark, run, tmp_path, output, job, good, bad
):
    run(job, "--lines", _write_text_file(tmp_path / "lines.txt", [good, "", *bad]))
    assert_rows(
        spark.read.parquet(f"{output}/quarantine").select("line", "reason"), bad.items()
    )


def test_history_chain_resumes_after_last_completed_stage(
    run, dump, output, monkeypatch
):
    command = ("run_history_chain", "--dump", dump, "--history", "A")
    with monkeypatch.context() as patch, pytest.raises(stops.SimulatedJobFailure):
        patch.setattr(by_history, "recommend", stops.stop)
        run(*command)
    with monkeypatch.context() as patch:
        patch.setattr(ids, "assign_ids", stops.stop)
        patch.setattr(ids, "numbered_references", stops.stop)
        run(*command)
    assert read_output_lines(output / "recommendations") == ["(A,(0.0,3.0))"]

    _write_text_file(dump, [*DUMP, "#%A"])
    run(*command)
    assert read_output_lines(output / "recommendations") == ["(A,(0.0,4.0))"]


def test_keyword_chain_persists_stages_and_resumes_after_failure(
    run, dump, output, monkeypatch
):
    command = ("run_keyword_chain", "--dump", dump, "--keywords", "unknown")
    with monkeypatch.context() as patch, pytest.raises(stops.SimulatedJobFailure):
        patch.setattr(by_keywords, "rank_matches", stops.stop)
        run(*command)
    assert all(
        any((output / stage).glob("*.parquet"))
        for stage in ("dictionary", "edges", "abstracts", "postings")
    )
    monkeypatch.setattr(ids, "assign_ids", stops.stop)
    monkeypatch.setattr(keyword_index, "build_postings", stops.stop)
    run(*command[:-1], "deep")
    assert [line[:8] for line in read_output_lines(output / "ranking")] == [
        "(A,0.999",
        "(C,0.999",
    ]


def test_loaders_write_edge_lines_and_one_index_line_per_term(
    run, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(keyword_index, "ID_RANGE_BITS", 1)
    run(
        "load_adjacency",
        "--lines",
        _write_text_file(tmp_path / "adjacency.txt", ["1 2 3 2", "4"]),
    )
    assert sorted(read_output_lines(output / "edges")) == ["1 2", "1 2", "1 3"]
    run(
        "load_term_index",
        "--lines",
        _write_text_file(
            tmp_path / "index.txt", ["a###9,1", "(a,List(30, 9))", "b###2"]
        ),
    )
    assert sorted(read_output_lines(output / "index")) == ["a###1,9,30", "b###2"]
    run(
        "build_keyword_index",
        "--abstracts",
        _write_text_file(tmp_path / "abstracts.txt", ["30###a", "1###a", "9###a"]),
    )
    assert read_output_lines(output / "index") == ["a###1,9,30"]
    assert read_output_lines(output / "index_tuples") == ["(a,List(1, 9, 30))"]


@pytest.mark.parametrize(
    "command, layout, good",
    [
        (["rank_graph", "--iterations", 1, "--citations"], "edges", "1 2"),
        (["recommend_by_history", "--history", 1, "--citations"], "edges", "1 2"),
        (["build_keyword_index", "--abstracts"], "abstracts", "1###text"),
    ],
)
def test_jobs_report_malformed_lines_and_fail_without_valid_lines(
    spark, run, output, capsys, command, layout, good
):
    with pytest.raises(SystemExit, match="1"):
        run(*command, _write_text_file(output.parent / "commas.txt", ["1,2", "2,3"]))
    assert "none of its 2 lines is valid" in capsys.readouterr().err
    run(*command, _write_text_file(output.parent / "mixed.txt", [good, "", "1,2"]))
    rejected_dir = output / "rejected" / layout
    assert_rows(
        spark.read.parquet(f"{rejected_dir}/quarantine").select("line"), [("1,2",)]
    )
    counts = json.loads((rejected_dir / "report.json").read_text())
    assert counts == {"n_lines": 3, "n_skipped": 1, "n_valid": 1, "n_malformed": 1}


def test_text_files_are_validated_against_specified_layout(spark, tmp_path, output):
    input_path = str(
        _write_text_file(tmp_path / "lines.txt", ["# comment", "1 2", "1 x", " "])
    )
    assert_rows(
        imports.validate_inputs(spark, input_path, str(output), "csv"),
        [("csv", 4, 1, 0, 3, 1, False)],
    )
    assert_rows(
        imports.validate_inputs(spark, input_path, str(output), "edges"),
        [("edges", 4, 2, 1, 1, 3, True)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/quarantine").select("line", "reason"),
        [("1 x", "bad_id")],
    )


def test_corpus_jobs_return_same_results_for_text_and_parquet(spark, table, tmp_path):
    texts = [(1, "Deep deep nets"), (2, "deep 3D"), (2, "")]
    session = spark.newSession()
    table("paper_id bigint, text string", texts).write.parquet(str(tmp_path / "table"))
    _write_text_file(tmp_path / "text", [f"{paper}###{text}" for paper, text in texts])
    for job in (
        corpus.score_tokens,
        corpus.summarise_tokens,
        lambda *args: corpus.look_up_tokens(*args, paper_id=2),
    ):
        from_text, from_table = (
            collect_sorted_rows(job(session, str(tmp_path / source)))
            for source in ("text", "table")
        )
        assert from_text and from_text == from_table


def test_explored_corpus_is_queryable_after_source_is_truncated(
    spark, tmp_path, output
):
    input_path = _write_text_file(
        tmp_path / "lines.txt", ["A-1###Deep deep", "02###deep nets", "3###", "!"]
    )
    session = spark.newSession()
    token_lists = [("A-1", ["deep"] * 2), ("02", ["deep", "nets"]), ("3", [])]
    assert_rows(imports.load_token_lists(spark, str(input_path)), token_lists)
    scores = corpus.explore_corpus(session, str(input_path), str(output), paper_id="02")
    input_path.write_text("")
    rare_idf = math.log10(4 / 2)
    common_idf = math.log10(4 / 3)
    expected = [
        ("02", "nets", 1, 1, rare_idf),
        ("A-1", "deep", 2, 2, 2 * common_idf),
        ("02", "deep", 1, 2, common_idf),
    ]
    assert_rows(scores, [(*row, 3, 2) for row in expected])
    assert_rows(
        session.sql("SELECT * FROM imported_document_frequencies"),
        [("deep", 2), ("nets", 1)],
    )
    report = json.loads((output / "report.json").read_text())
    assert report["tokens"] == [["deep", "nets"]]
    assert [(row["paper_id"], row["token"]) for row in report["highest_scores"]] == [
        row[:2] for row in expected
    ]
