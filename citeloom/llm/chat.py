"""Chat formatting into training windows under a token budget, in built-in functions only.

Prefix sums of the turns' tokens place every turn on a line, and a grid on that line groups whole
turns into spans. A window is the system turn, as much of the history before a span as is allowed
and fits, and the span. Only the span's assistant texts are under the loss mask, so each is learned once.

All of this happens after one shuffle of the text, which deals very long conversations to tasks in sections.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    flatten,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from citeloom.session import apply_defaults
from citeloom.sources.scratch import materialize

_SECTION_KEYS = ["conv_id", "section"]

# Sections are made of blocks, which get one turn number for every so many tokens of a section.
_TOKENS_PER_BLOCK_TURN = 1000

# History reaches into two cells of the grid at most, and a section's border may cut one of them in two.
_HISTORY_SPANS = 3

_MARKERS_PER_TURN = 3


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``opening + role + separator + text + closing``.

    Inside roles and texts, these markers and the ``reserved`` strings get a backslash after their
    first character: ``</s>`` becomes ``<\\/s>``, which in turn becomes ``<\\\\/s>``. All else is unchanged.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self._controls()
        special = {"\\", *(control[:1] for control in controls)}
        overlap = any(
            one.startswith(other) for one in controls for other in set(controls) - {one}
        )
        if (
            overlap
            or len(set(controls)) < len(controls)
            or any(len(c) < 2 or special & set(c[1:]) for c in controls)
        ):
            raise ValueError(
                "no control string may begin another, or go on with a backslash or the start of one"
            )

    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def _first_character(self, backslashes: str) -> str:
        cases = (
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self._controls()
        )
        return f"({'|'.join(cases)})"

    def escape(self, text: Column | str) -> Column:
        return regexp_replace(text, self._first_character(r"\\*+"), r"$1\\")

    def unescape(self, text: Column | str) -> Column:
        return regexp_replace(text, self._first_character(r"\\++") + r"\\", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def estimated_tokens(text: Column) -> Column:
    """About as many tokens as a subword vocabulary makes: up to four letters, three digits or one sign each."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def format_windows(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    section_tokens: int = 1_000_000,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, first_token, text, loss_spans, ...)`` windows.

    ``first_token`` is the place of a window's span in its conversation and orders the windows. The
    first ``n_repeated`` turns of ``text`` are repeats: an opening system turn, and whole turns of up
    to ``history_tokens`` (and half the room). ``loss_spans`` are ``(start, length)`` in code points
    from 0. ``n_tokens`` is at most ``max_tokens``, except that no turn is ever cut: one that does not
    fit beside the system turn gets a window of its own, marked ``over_budget``.

    A conversation that may have more than ``section_tokens`` is formatted in numbered sections of about
    that size; for all others ``section`` is null. A span ends with its section, but repeats cross the border.

    Null texts and roles are empty. Rows without a turn number come last, and equal numbers go by
    role and text; repeated rows are all kept. Rows without a conversation are left out, other
    columns are ignored, and no rows give no rows.
    """
    if min(max_tokens, section_tokens) < 1 or history_tokens < 0:
        raise ValueError(
            "windows and sections need a positive budget, and the history none below 0"
        )
    apply_defaults(turns.sparkSession)
    texts = (f"ifnull(string({name}), '') AS {name}" for name in ("role", "text"))
    rows = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id", "bigint(turn) AS turn", *texts
    )

    def measure(plain: DataFrame) -> DataFrame:
        escaped = plain.withColumns(
            {name: template.escape(name) for name in ("role", "text")}
        )
        n_tokens = (
            count_tokens(col("role")) + count_tokens(col("text")) + _MARKERS_PER_TURN
        )
        return escaped.withColumn("n_tokens", n_tokens.cast("bigint"))

    long = _filter_long_conversations(rows, section_tokens)
    sections = _partition_by_section(
        measure(rows), measure(long), min(history_tokens, max_tokens), section_tokens
    )
    return _prepend_context(
        _build_spans(sections, max_tokens, history_tokens, template), max_tokens
    )


def parse_new_turns(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The ``(role, text)`` turns of a window that are no repeats, parsed from its text and unescaped."""

    def parse(turn: Column) -> Column:
        parts = split(
            turn, f"{re.escape(template.separator)}|{re.escape(template.closing)}"
        )
        return struct(
            template.unescape(parts[0]).alias("role"),
            template.unescape(parts[1]).alias("text"),
        )

    pieces = split("text", re.escape(template.opening))
    return transform(
        F.filter(pieces, lambda _, place: place > col("n_repeated")), parse
    )


def extract_loss_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """All text under a window's loss mask, unescaped."""
    masked = transform(
        "loss_spans", lambda span: substr("text", span["start"] + 1, span["length"])
    )
    return array_join(transform(masked, lambda text: template.unescape(text)), "")


def _filter_long_conversations(turns: DataFrame, section_tokens: int) -> DataFrame:
    """The turns of the conversations that may exceed a section. Bytes bound their tokens and cost less to count."""
    n_bytes = F.sum(
        octet_length("role") + octet_length("text") + _MARKERS_PER_TURN
    ).alias("n_bytes")
    long = turns.groupBy("conv_id").agg(n_bytes).filter(col("n_bytes") > section_tokens)
    return turns.join(materialize(long), "conv_id", "left_semi")


def _partition_by_section(
    turns: DataFrame, long: DataFrame, history_tokens: int, section_tokens: int
) -> DataFrame:
    """The ``turns`` partitioned by section, of which only the ``long`` conversations have several.

    Besides the turns that are ``is_own``, a section gets the blocks that may hold its history, and
    ``skipped`` counts the tokens before those. It also gets the opening system turn, with a null ``skipped``.
    """
    block = expr(
        f"ifnull(turn div {max(section_tokens // _TOKENS_PER_BLOCK_TURN, 1)}, {2**63 - 1})"
    ).alias("block")
    own = expr(f"(end - n_tokens) div {section_tokens}")
    following = expr(
        f"sequence(end div {section_tokens}, (end + {history_tokens}) div {section_tokens})"
    )
    skipped = F.min(expr("end - n_tokens")).over(Window.partitionBy(*_SECTION_KEYS))
    routes = materialize(
        long.groupBy("conv_id", block)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "end",
            F.sum("n_tokens").over(Window.partitionBy("conv_id").orderBy("block")),
        )
        .withColumn("section", explode(array_union(array(own), following)))
        .select(
            *_SECTION_KEYS,
            "block",
            (col("section") == own).alias("is_own"),
            skipped.alias("skipped"),
        )
    )
    dealt = (
        turns.select("*", block)
        .join(routes, ["conv_id", "block"], "left")
        .fillna({"is_own": True, "skipped": 0})
    )

    opening = F.min(
        struct(
            block,
            "turn",
            "role",
            expr("IF(role = 'system', text, '') AS text"),
            "n_tokens",
        )
    )
    openings = (
        long.groupBy("conv_id")
        .agg(opening.alias("opening"))
        .select("conv_id", "opening.*")
    )
    later_sections = routes.filter("skipped > 0").select(*_SECTION_KEYS).distinct()
    retained = later_sections.join(
        openings.filter("role = 'system'"), "conv_id"
    ).withColumn("is_own", lit(False))
    return dealt.unionByName(retained, allowMissingColumns=True).repartition(
        *_SECTION_KEYS
    )


def _build_spans(
    sections: DataFrame, max_tokens: int, history_tokens: int, template: ChatTemplate
) -> DataFrame:
    """One row per span, with its spelled ``turns`` and the places of its ``targets`` in the section's text.

    After the system turn, cell ``c`` of the grid covers ``room`` tokens from ``c * stride`` on, so
    neighbouring cells overlap by the history. A turn belongs to the first cell that reaches its end.
    If it starts before that cell, it is a span by itself.
    """
    in_order = Window.partitionBy(*_SECTION_KEYS).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_chars = (
        length("role")
        + length("text")
        + len(template.opening + template.separator + template.closing)
    )
    prefix_sums = {
        "end": col("skipped")
        + F.sum(expr("IF(skipped IS NULL, 0, n_tokens)")).over(so_far),
        "chars_end": F.sum("n_chars").over(so_far),
        "system": first(
            expr("IF(role = 'system' AND zeroifnull(skipped) = 0, n_tokens, 0)")
        ).over(so_far),
    }
    spelled = concat(
        lit(template.opening),
        "role",
        lit(template.separator),
        "text",
        lit(template.closing),
    )
    text_start = col("chars_end") - len(template.closing) - length("text")
    target = struct(
        text_start.alias("start"), length("text").cast("bigint").alias("length")
    )
    return (
        sections.withColumn("n_chars", n_chars)
        .withColumns(prefix_sums)
        .withColumn("end", coalesce("end", "n_tokens"))
        .withColumn("start", expr("end - n_tokens"))
        .withColumn("room", expr(f"greatest({max_tokens} - system, 1)"))
        .withColumn("history", expr(f"least({history_tokens}, room div 2)"))
        .withColumn("stride", expr("room - history"))
        .withColumn("cell", expr("greatest(end - system - history - 1, 0) div stride"))
        .withColumn(
            "span",
            expr(
                "IF(start <= system, 0, 2 * cell - int(start - system < cell * stride))"
            ),
        )
        .groupBy(*_SECTION_KEYS, "span", "is_own", "system")
        .agg(
            F.min("start").alias("first_token"),
            F.min(expr("chars_end - n_chars")).alias("first_char"),
            expr(
                "greatest(min(start - history), max(end - room), system) AS history_start"
            ),
            sort_array(
                collect_list(struct("start", "n_tokens", spelled.alias("text")))
            ).alias("turns"),
            sort_array(collect_list(when(col("role") == "assistant", target))).alias(
                "targets"
            ),
        )
    )


def _prepend_context(spans: DataFrame, max_tokens: int) -> DataFrame:
    """Make a window of each of a section's own spans, by putting the system turn and the history before it."""
    in_order = Window.partitionBy(*_SECTION_KEYS).orderBy("first_token")
    before = {
        "opening": first(F.slice("turns", 1, 1)).over(
            in_order.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "earlier": collect_list("turns").over(
            in_order.rowsBetween(-_HISTORY_SPANS, -1)
        ),
    }
    system = F.slice("opening", 1, expr("int(system > 0 AND first_token > 0)"))
    history = F.filter(
        flatten("earlier"), lambda turn: turn["start"] >= col("history_start")
    )
    windows = (
        spans.withColumns(before)
        .filter("is_own")
        .withColumn("repeated", concat(system, history))
        .withColumn("context", array_join("repeated.text", ""))
        .withColumn("shift", length("context") - col("first_char"))
        .withColumn(
            "n_tokens",
            expr(
                "aggregate(concat(repeated.n_tokens, turns.n_tokens), 0L, (a, b) -> a + b)"
            ),
        )
    )
    loss_spans = transform(
        "targets", lambda span: span.withField("start", span["start"] + col("shift"))
    )
    return windows.select(
        "conv_id",
        "first_token",
        concat("context", array_join("turns.text", "")).alias("text"),
        loss_spans.alias("loss_spans"),
        size("repeated").cast("bigint").alias("n_repeated"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_budget"),
        "section",
    )
