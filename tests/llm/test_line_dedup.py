"""Line dedup against a comparison of all pairs of lines."""

import random

from kelpflow.llm import line_dedup


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def brute(rows):
    lines = [(d is not None, d or 0, i, x.strip().lower()) for d, t in rows for i, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[3]]
    near = lambda a, b: a == b or min(len(a), len(b)) >= 16 and abs(len(a) - len(b)) < 2 and edits(a, b) < 2
    return {(x[1] if x[0] else None, x[2]) for x in lines for y in lines if y[:3] < x[:3] and near(x[3], y[3])}


def changed(line, rng, times):
    for _ in range(times):
        at, kind = rng.randrange(len(line) + 1), rng.randrange(3)
        line = line[:at] + (rng.choice("abcé ") if kind else "") + line[at + (kind < 2) :]
    return line


def test_matches_all_pairs(spark):
    rng = random.Random(7)
    bases = ["".join(rng.choices("abcdeé ", k=n)) for n in (16, 17, 18, 31, 32, 33, 60, 130)]
    rows = [(i, "\n".join(changed(rng.choice(bases), rng, rng.randrange(4)) for _ in range(4))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "short\nshort"), (None, bases[4] + "\nno repeat of any other line"), (63, "Page 12 of 90 pages\n  page 13 of 90 PAGES"), (64, "page 77 of 90 pages\n" * 2)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, line string, a int")
    got = line_dedup.repeated_lines(docs).collect()
    assert len(got) == len({(r["doc_id"], r["line_no"]) for r in got})
    assert {(r["doc_id"], r["line_no"]) for r in got} == brute(rows)
    left = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    gone = brute(rows)
    for d, t in rows:
        lines = (t or "").split("\n")
        want = "\n".join(x for i, x in enumerate(lines) if (d, i) not in gone)
        assert left.get(d) == (t if t is None else want if want.strip() or not any((d, i) in gone for i in range(len(lines))) else None)


def test_short_lines_repeat_only_equal_lines(spark):
    rows = [(0, "Yes.\n\nNo.\nA line that is long enough"), (1, "yes. \n\nNo.\nA line that is long enough"), (2, "Yes!\n\nno.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["line_no"], r["kept_doc_id"], r["kept_line_no"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(1, 0, 0, 0), (1, 2, 0, 2), (1, 3, 0, 3), (2, 2, 0, 2)}
    left = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left == {0: rows[0][1], 2: "Yes!\n"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.remove_repeated_lines(docs).count() == 0
