"""Long chains of copies are linked in few rounds."""

import random

from mercato.llm import near_copies


def test_a_chain_in_order_takes_few_rounds(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(near_copies, "stage", lambda df, name, own=near_copies.stage: staged.append(name) or own(df, name))
    chain = [(n, n + 1) for n in range(1000)] + [(5000, 4000), (4000, 4500), (7, 7)]
    got = {r.id: r.group for r in near_copies.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(1001), 0) | dict.fromkeys((4000, 4500, 5000), 4000)
    assert staged.count("moves") <= 25


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    group = {n: n for link in links if link[0] != link[1] for n in link}
    for a, b in links:
        if a != b:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    assert {r.id: r.group for r in near_copies.components(spark.createDataFrame(links, "a long, b long")).collect()} == group
    assert near_copies.components(spark.createDataFrame([], "a long, b long")).collect() == []
