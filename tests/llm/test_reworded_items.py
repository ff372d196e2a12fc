"""Benchmark items in made-up documents, with a share of their words replaced: how many are found, and nothing else."""

import random

from factloom.llm.decontaminate import SHARED, common_subsequence, find_leaks


def test_reworded_items_are_found(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    weights = [1 / (i + 5) for i in range(4000)]

    def text(n):
        return rng.choices(words, weights, k=n)

    items = [text(rng.randint(12, 80)) for _ in range(300)]
    documents, planted = [], set()
    for i, item in enumerate(items):
        answer = rng.randint(3, 6)  # the item's last words, kept in the document
        reworded = [rng.choice(words) if k < len(item) - answer and rng.random() < rng.choice((0, 0.15, 0.3)) else w
                    for k, w in enumerate(item)]
        documents.append((i, " ".join(text(rng.randint(0, 300)) + reworded + text(rng.randint(0, 300)))))
        if common_subsequence(item, reworded) >= SHARED * len(item):
            planted.add((i, i))
        items[i] = " ".join(item[:-answer]) + ". " + " ".join(item[-answer:])
    documents += [(1000 + i, " ".join(text(400))) for i in range(300)]
    documents += [(2000, None), (2001, ""), (2002, items[0]), (2002, items[0]), (2003, items[1][:20])]
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string").repartition(4),
                       spark.createDataFrame([*enumerate(items), (900, None), (901, " ")], "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(pairs & planted) >= 0.95 * len(planted)
    assert pairs - planted == {(2002, 0)}
    assert all(r.shared == 1 for r in found if r.doc_id == 2002)
