"""Vector codes against a plain search over all entries with Python's integers."""

import math

import numpy as np
import pytest

from pitwall.llm import vector_codes as V


def plain_nearest(part, entries):
    distances = [sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)) for entry in entries]
    return distances.index(min(distances)), min(distances)


def plain_codes(rows, parts, entries, rounds):
    """``{id: (code, error)}`` and the codebooks, one part after the other."""
    vectors = {i: [math.floor(V.SCALE * x) for x in v] for i, v in rows}
    width = len(next(iter(vectors.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = []
    for p in range(parts):
        book = [cut(vectors[i], p) for i in sorted(vectors)[:entries]]
        for _ in range(rounds):
            near = [plain_nearest(cut(v, p), book)[0] for v in vectors.values()]
            for e in range(len(book)):
                mine = [cut(v, p) for v, n in zip(vectors.values(), near, strict=True) if n == e]
                if mine:
                    book[e] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
        books.append(book)
    found = {i: [plain_nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in vectors.items()}
    return {i: ("".join(f"{n:02x}" for n, _ in f), sum(d for _, d in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("width", [1, 3, 4, 7])
@pytest.mark.parametrize("size", [3, 2**40])
def test_the_search_equals_comparing_all_entries(width, size):
    draw = np.random.default_rng(width)
    parts, entries = draw.integers(-size, size, (200, width)), draw.integers(-size, size, (20, width))
    entries[7] = entries[3]  # the first of two equal entries wins
    index, distance = V.nearest(parts, entries)
    expected = [plain_nearest(p.tolist(), entries.tolist()) for p in parts]
    assert list(zip(index.tolist(), map(int, distance), strict=True)) == expected


def test_transform_orders_rows_by_sign_changes_and_keeps_distances():
    for width in (1, 2, 8):
        matrix = V.walsh(width)
        assert [int((np.diff(row) != 0).sum()) for row in matrix] == list(range(width))
        assert (matrix @ matrix.T == width * np.eye(width)).all()


@pytest.mark.parametrize("scale", [0.4, 1e25])
def test_codes_equal_a_plain_version(spark, scale):
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=12) * scale).tolist()) for i in range(90)]
    expected, books = plain_codes(rows, parts=4, entries=8, rounds=2)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = V.fit_codebooks(frame, parts=4, entries=8)
    assert found.tolist() == books
    codes = {r["vec_id"]: (r["code"], r["error"]) for r in V.encode(frame, found, keep=("vec_id",)).collect()}
    held = lambda error: error if error < 1 << 63 else None
    assert codes == {i: (code, held(error)) for i, (code, error) in expected.items()}


def test_odd_rows(spark):
    nan, inf = math.nan, math.inf
    rows = [(i, [i / 7, -i / 3, 0.5, 1.0], i % 2, "x") for i in range(6)] + [(2, [2 / 7, -2 / 3, 0.5, 1.0], 0, "x")]
    rows += [(10, None, 1, "x"), (11, [1.0, None, 1.0, 1.0], 1, "x"), (12, [nan, 1.0, 1.0, 1.0], 1, "x")]
    rows += [(13, [-inf, 1.0, 1.0, 1.0], 1, "x"), (14, [0.25], None, "x"), (15, [], None, "x"), (None, [1.0] * 4, 1, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    books = V.fit_codebooks(frame, parts=2, entries=64)
    codes = V.encode(frame, books)
    found = codes.collect()
    # Unusable vectors have no code, repeats have one each, and short ones count as filled up.
    assert sorted((r["vec_id"] is None, r["vec_id"] or 0) for r in found) == [
        (False, i) for i in (0, 1, 2, 2, 3, 4, 5, 14, 15)
    ] + [(True, 0)]
    assert all(r["error"] == 0 for r in found)  # every vector has its own entry
    assert V.decode(next(r["code"] for r in found if r["vec_id"] == 14), books).tolist() == [0.25, 0, 0, 0]
    totals = V.with_total(codes, "label", codes["error"] + 1, "total").collect()
    assert {(r["label"], r["total"]) for r in totals} == {(0, 4), (1, 4), (None, 2)}
    none = V.encode(frame.limit(0), V.fit_codebooks(frame.limit(0)))
    assert none.columns == ["vec_id", "label", "code", "error"] and none.count() == 0
