import random

from shelfmark.operators import headings


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_variants(counts):
    names = sorted(counts)
    first = {n: n for n in names}

    def root(n):
        while first[n] != n:
            n = first[n]
        return n

    linked = set()
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            short = min(len(a), len(b))
            if (short >= 8 and abs(len(a) - len(b)) <= 2 and [c for c in a if c in "0123456789"] == [c for c in b if c in "0123456789"]
                    and distance(a, b) <= (2 if short >= 16 else 1)):
                linked |= {a, b}
                x, y = sorted((root(a), root(b)))
                first[y] = x
    groups = {}
    for n in linked:
        groups.setdefault(root(n), []).append(n)
    return {(n, counts[n], min(g, key=lambda m: (-counts[m], m))) for g in groups.values() for n in g}


def test_variants_equal_a_comparison_of_all(spark, scratch):
    draw = random.Random(4)
    names = {"".join(draw.choices("abé 1", k=n)) for n in (7, 8, 9, 15, 16, 17, 30) for _ in range(6)}
    for name in sorted(names):  # Slips: one to three edits, and a chain that walks away from its start.
        for _ in range(8):
            for _ in range(draw.randrange(1, 4)):
                at = draw.randrange(len(name))
                name = name[:at] + draw.choice(["", "x", "é", "2"]) + name[at + draw.randrange(2):]
            names.add(name)
    names |= {"smith, john" + "𝄞" * k for k in range(12)}
    counts = {n: draw.randrange(1, 5) for n in names if n}
    got = headings.heading_variants(spark.createDataFrame(list(counts.items()), "heading string, records long"), f"{scratch}/g")
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_variants(counts)


def test_no_variants(spark, scratch):
    rows = spark.createDataFrame([("one heading", 1), ("another heading", 2)], "heading string, records long")
    assert headings.heading_variants(rows, f"{scratch}/g").count() == 0


def test_no_join_passes_through_the_driver(spark, scratch):
    rows = spark.createDataFrame([("one heading", 1), ("one headinx", 2)], "heading string, records long")
    found = headings.heading_variants(rows, f"{scratch}/g")
    assert {tuple(r) for r in found.collect()} == {("one heading", 1, "one headinx"), ("one headinx", 2, "one headinx")}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
