"""Repeated line passages against a plain version, on rows made for the test."""

from __future__ import annotations

from ledgerlens.llm.line_dedup import remove_repeated_lines


def plain(rows: list[tuple[int, str | None]], width: int = 3) -> dict[int, str | None]:
    first: dict[tuple, tuple[int, int]] = {}
    out = {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for p in range(len(filled) - width + 1):
            window = tuple(lines[k].strip(" ") for k in filled[p: p + width])
            at = first.setdefault(window, (doc_id, p))
            if at != (doc_id, p):
                begin = max(p, at[1] + width) if at[0] == doc_id else p
                gone |= {filled[k] for k in range(begin, p + width)}
        out[doc_id] = text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_removes_later_places_only(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\n c \nd\ny"), (3, "b\nc\nd"), (4, "a\na\na\na\na\na"), (5, None), (6, ""),
            (7, "a\nb"), (8, "x\na\nb\nc"), (9, "p\nq\nr\np\nq\nr\ns")]
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in rows], "doc_id long, text string, gone string, key long")
    found = remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "gone", "key", "lines_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == plain(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    twice = remove_repeated_lines(spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc")], schema))
    assert [r.text for r in twice.collect()] == ["a\nb\nc"] * 3
