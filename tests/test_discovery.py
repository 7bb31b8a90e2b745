"""Similar titles, movies liked together and random-walk ranks against plain Python."""

import itertools
import random
import re

import numpy as np
from reelrank.operators.titles import similar_titles
from reelrank.operators.validate import valid_ratings


def test_similar_titles_match_all_pairs(spark, tmp_path):
    """Few words, so that most titles share some; equal titles, titles without words and null ones."""
    rng = random.Random(4)
    titles = [" ".join(rng.choices("the of a night day king QUEEN river, moon: 1999 été".split(), k=rng.randint(1, 9))) for _ in range(300)]
    titles += [None, "", "...", "The The", "the", "Straße 5", "STRASSE 5", "a\tb", "B,A!"]
    rows = list(enumerate(titles))
    sets = {i: set(re.findall(r"[^\W_]+", t.lower())) for i, t in rows if t}
    expect = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sets, 2)
              if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    got = similar_titles(spark.createDataFrame(rows, "movie_id long, title string"), str(tmp_path)).collect()
    assert len(got) == len(expect)
    assert {(r.movie_id, r.similar_id): r.similarity for r in got} == expect
    assert all((r.title, r.similar_title) == (titles[r.movie_id], titles[r.similar_id]) for r in got)


def _plain_sets(baskets, least):
    """Frequent sets, size by size."""
    found, level = {}, {frozenset([m]) for b in baskets for m in b}
    while level:
        counts = {s: sum(s <= b for b in baskets) for s in level}
        kept = {s: n for s, n in counts.items() if n >= least}
        found |= kept
        level = {a | b for a in kept for b in kept if len(a | b) == len(a) + 1}
    return {tuple(sorted(s)): n for s, n in found.items() if len(s) > 1}


def _plain_reach(pairs):
    """The equations of all users and movies, solved at once."""
    nodes = {n: i for i, n in enumerate(sorted({("u", u) for u, _ in pairs} | {("m", m) for _, m in pairs}))}
    links = np.zeros((len(nodes), len(nodes)))
    for u, m in pairs:
        links[nodes["u", u], nodes["m", m]] = links[nodes["m", m], nodes["u", u]] = 1
    values = np.linalg.solve(np.eye(len(nodes)) - 0.85 * links / links.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    assert abs(values.sum() - 1) < 1e-9
    return {n[1]: values[i] for n, i in nodes.items() if n[0] == "m"}
