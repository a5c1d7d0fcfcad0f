"""Latest earlier offer that is large enough, against comparing every pair."""

import datetime as dt
import random

from quarry.operators.matching import latest_covering

KIND = "customer long, item string, name string, amount long, at timestamp"
START = dt.datetime(2024, 1, 1)


def plain_match(want, offers):
    customer, item, _, amount, at = want
    if None in (customer, item, amount, at):
        return None, None, None
    fits = [o for o in offers if o[:2] == (customer, item) and None not in (o[3], o[4]) and o[4] <= at and o[3] >= amount]
    return min(((o[2], o[3], o[4]) for o in fits), key=lambda o: (START - o[2], -o[1], o[0]), default=(None, None, None))


def test_matches_agree_with_all_pairs(spark):
    rng = random.Random(5)

    def events(n):
        return [(rng.choice([1, 1, 1, 2, None]), rng.choice(["a", "a", "b", None]), rng.choice("pqrs"), rng.choice([None, *range(1, 30)]),
                 rng.choice([None, *(START + dt.timedelta(hours=h) for h in range(40))])) for _ in range(n)]

    wants, offers = events(400), events(500)
    wants += wants[:20]
    offers += offers[:20]
    want_table, offer_table = (spark.createDataFrame([(*r, 0) for r in rows], KIND + ", found_name int") for rows in (wants, offers))
    got = latest_covering(want_table, offer_table, ["customer", "item"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*w, *plain_match(w, offers)) for w in wants), key=str)
    assert latest_covering(want_table, offer_table.limit(0), ["customer", "item"]).where("found_at is not null").count() == 0
    assert latest_covering(want_table.limit(0), offer_table, ["customer", "item"]).count() == 0
