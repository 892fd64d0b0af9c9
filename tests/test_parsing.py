"""Files and pages are parsed some at a time, whatever their number."""

from __future__ import annotations

from costlake.sources.parsing import PARSED_BYTES, parse_rows


def test_rows_are_parsed_in_parts_of_bounded_size(spark):
    def parse(rows):
        sizes = [(i, len(text or "")) for i, text in rows]
        for i, size in sizes:
            yield i, size, [str(i), None], sum(s for _, s in sizes)

    texts = [400_000] * 7 + [3 * PARSED_BYTES, 5, 0, None]
    df = spark.createDataFrame([(i, n if n is None else "x" * n) for i, n in enumerate(texts)], "i int, text string").coalesce(1)
    got = sorted(parse_rows(df, parse, "i int, size bigint, cells array<string>, held bigint").collect())
    assert [(r.i, r.size, r.cells) for r in got] == [(i, n or 0, [str(i), None]) for i, n in enumerate(texts)]
    assert all(r.held <= PARSED_BYTES or r.held == r.size for r in got)
