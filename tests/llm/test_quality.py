"""Test line-level quality rules and check document metrics against a Python reference."""

import random
import re
import textwrap
from collections import Counter

from pyspark.sql.functions import col

from demandkit.llm import queries
from demandkit.llm.quality import (
    BOILERPLATE_PHRASES,
    QualityRules,
    first_failed_rule,
    clean_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    has_native_plan,
    get_physical_plan,
    prose,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NAV_MENU_TEXT = "Home | News | Sport | Contact"


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_first_failed_rule_per_line(spark):
    expected = {
        "The harvest came early this year.": None,
        "It rained. See the map below": None,
        "今日は晴れです。": None,
        " \t": None,
        f"{prose(60, 1)} Their privacy policy was the subject of the trial.": None,
        NAV_MENU_TEXT: "navigation",
        "Shop > Garden > Tools.": "navigation",
        "This site USES COOKIES.": "boilerplate",
        "© Beispiel GmbH. Alle Rechte vorbehalten.": "boilerplate",
        "Copyright (c) 2021 Exemple SA.": "boilerplate",
        "Usamos galletas. [Aceptar] [Rechazar]": "boilerplate",
        "Copyright was extended in 1998 [1] [2].": None,
        "read more": "punctuation",
        "win$$$ big### now***.": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
    }
    lines_df = make_documents(spark, list(expected))
    result_df = lines_df.select("text", first_failed_rule(col("text"), QualityRules()))
    assert dict(result_df.collect()) == expected


def test_removes_failed_lines_and_rejects_documents_over_loss_limit(spark):
    body = f"{prose(30, 1)}\n\n{prose(30, 2)}\n"
    texts = [
        body,
        f"{NAV_MENU_TEXT}\n{body}All rights reserved.",
        body + prose(90, 3).replace(" ", " | "),
    ]
    unchanged, trimmed, rejected = collect_sorted_by_id(
        clean_documents(make_documents(spark, texts))
    )
    assert (unchanged.kept, unchanged.clean_text, unchanged.removed_chars) == (
        True,
        body,
        0,
    )
    assert (trimmed.kept, trimmed.clean_text) == (True, body[:-1])
    assert (trimmed.n_navigation_lines, trimmed.n_boilerplate_lines) == (1, 1)
    assert not rejected.base_failed and not rejected.kept


def wrapped(text, width=72):
    return "\n".join(textwrap.fill(line, width) for line in text.split("\n"))


def test_preserves_wrapped_prose_between_navigation_and_boilerplate(spark):
    body = f"{prose(30, 1)} Their privacy policy cost 5% and / or 6% / year in {prose(40, 2)} See"
    texts = [wrapped(body, width) for width in range(45, 100)]
    pages = [
        f"{NAV_MENU_TEXT} | Weather | Archive\n{text}\n\nAll rights reserved."
        for text in texts
    ]
    rows = collect_sorted_by_id(clean_documents(make_documents(spark, pages)))
    assert [row.clean_text for row in rows] == [text + "\n" for text in texts]


def test_line_wrapping_rarely_changes_filtering_and_preserves_clean_documents(
    spark, larger_dir
):
    texts = [
        doc.text for doc in collect_sorted_by_id(queries.read_table(spark, larger_dir))
    ]
    input_dfs = (
        make_documents(spark, version) for version in (texts, list(map(wrapped, texts)))
    )
    pairs = list(
        zip(*(collect_sorted_by_id(clean_documents(docs_df)) for docs_df in input_dfs))
    )
    assert sum(before.kept != after.kept for before, after in pairs) < 0.01 * len(pairs)
    clean_rows = [
        after for before, after in pairs if before.kept and not before.removed_chars
    ]
    assert len(clean_rows) > len(pairs) / 2 and not any(
        row.removed_chars for row in clean_rows
    )


def test_clean_text_and_kept_flag_match_reference(spark, larger_dir):
    def fails_line_rules(line):
        n_separators = len(re.findall(r"\||(?<= )[>»›·•/](?= )", line))
        is_boilerplate = any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES)
        is_boilerplate |= bool(re.match(r"©|copyright (\(c\) |© )?\d{4}", line.lower()))
        return bool(line.strip()) and (
            (n_separators >= 2 and len(line) <= 30 * (n_separators + 1))
            or (is_boilerplate and len(line) <= 200)
            or not set(line) & set(".!?")
            or 10 * len(re.findall(r"[#*$%&|<>]|[!?](?=[!?])", line)) > len(line)
        )

    # Insert blank lines so that no line is treated as a wrapped continuation of another.
    texts = [
        doc.text.replace("\n", "\n\n")
        for doc in collect_sorted_by_id(queries.read_table(spark, larger_dir))
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(clean_documents(make_documents(spark, texts))),
        strict=True,
    ):
        removed_chars = sum(
            len(line) for line in text.split("\n") if fails_line_rules(line)
        )
        assert row.clean_text == "\n".join(
            line for line in text.split("\n") if not fails_line_rules(line)
        )
        assert row.kept == (
            not figures(text)[-1] and 100 * removed_chars <= 40 * len(text)
        )


def test_max_loss_percent_is_inclusive(spark):
    rules = QualityRules(min_words=1, max_loss_percent=40)
    rows = collect_sorted_by_id(
        clean_documents(make_documents(spark, ["abcd.\nwxyz", "abc.\nvwxyz"]), rules)
    )
    assert [row.kept for row in rows] == [True, False]


def test_metrics_for_edge_case_long_and_repetitive_documents(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a\n", "b\t", "#\r\n"], k=k))
        for k in range(0, 120, 3)
    ]
    long_text = prose(60_000, 1) + "\n" + prose(500, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        long_text,
        "a " * 8,
        "a " * 9,
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 2), None, None]
    cleaned_df = clean_documents(
        make_documents(spark, texts, ids, KEPT=texts, figures=ids)
    )
    assert cleaned_df.columns[:3] == ["doc_id", "text", "figures"]
    actual = [
        row[1:]
        for row in collect_sorted_by_id(cleaned_df.select("doc_id", *METRIC_COLUMNS))
    ]
    assert actual == list(map(figures, texts))
    assert [row.text for row in cleaned_df.filter("kept").collect()] == [long_text]
    assert clean_documents(make_documents(spark, [])).collect() == []


def test_quality_verdicts_agree_with_labels_on_full_table(spark, larger_dir):
    result_df = queries.quality_verdicts(spark, larger_dir)
    assert has_native_plan(result_df) and "Exchange" not in get_physical_plan(result_df)
    rows = collect_sorted_by_id(result_df)
    docs = collect_sorted_by_id(queries.read_table(spark, larger_dir))
    assert [row[1:7] for row in rows] == [figures(doc.text) for doc in docs]
    labels = {
        r.doc_id: r.quality
        for r in collect_sorted_by_id(queries.read_table(spark, larger_dir, "labels"))
    }
    eligible_rows = (row for row in rows if row.doc_id in labels and row.n_words >= 20)
    matches = [row.kept == labels[row.doc_id] for row in eligible_rows]
    assert sum(matches) >= 0.97 * len(matches)
