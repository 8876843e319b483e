"""Test winnowing-based line deduplication against a brute-force search of every run of lines."""

import random

import pytest

from hazecast.llm import queries, queries_sql
from hazecast.llm.line_dedup import remove_repeated_runs
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_documents,
    get_physical_plan,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
)


def remove_duplicate_lines(
    texts: list[str], min_lines: int, min_words: int
) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, to_remove = text.split("\n"), set()
        non_blank = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                is_long_enough = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if is_long_enough and run in seen:
                    to_remove.update(range(non_blank[first][0], non_blank[last][0] + 1))
                seen.add(run)
        results.append(
            "\n".join(
                line for index, line in enumerate(lines) if index not in to_remove
            )
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 30), (1, 50)])
def test_keeps_only_first_occurrence_of_repeated_runs(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    pool = [
        random_text(seed, count)
        for seed, count in enumerate([1, 2, 3, 4, 12, 24, 26, 49, 50, 70])
    ]
    pool += ["", " \t", f"  {pool[0]}\r"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(150)]
    actual = remove_repeated_runs(
        make_documents(spark, enumerate(texts)), min_lines, min_words
    )
    expected = remove_duplicate_lines(texts, min_lines, min_words)
    assert [row.text for row in sorted(actual.collect())] == expected


def test_edge_cases(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        (None, "x\ny\nz", "x\ny\nz", 0),
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "\n\n\n\n", "\n\n\n\n", 0),
        (4, "a\nb\nc", "a\nb\nc", 0),
        (4, "a\nb\nc", "a\nb\nc", 0),
        (5, "a\nb\nc", "", 3),
        (6, "top\nx\n\ny\nz\nend\na\nb", "top\nend\na\nb", 4),
        (7, "o\no\no\no\no", "o", 4),
        (8, long_text, long_text, 0),
        (
            9,
            f"first\n{long_text}\n{long_text.upper()}",
            f"first\n{long_text.upper()}",
            20_000,
        ),
    ]
    df = with_clashing_columns(make_documents(spark, (case[:2] for case in cases)))
    result = remove_repeated_runs(df)
    assert result.columns == [*df.columns, "removed_lines"]
    actual = result.orderBy("doc_id").collect()
    assert [(row.text, row.removed_lines) for row in actual] == [
        case[2:] for case in cases
    ]
    assert {row[name] for row in actual for name in CLASHING_COLUMNS} == {"own"}
    assert "Python" not in get_physical_plan(result)


def test_empty_input(spark):
    assert remove_repeated_runs(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    expected = run_corpus_sql(queries_sql.DEDUPLICATED_LINES, small_data)
    assert_same_rows(queries.deduplicated_lines(spark, small_data).toArrow(), expected)
