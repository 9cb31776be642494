"""Customers grouped despite typing differences, against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from starmart.operators import duplicates, groups
from starmart.plans import jobs


def _near(a: str, b: str) -> bool:
    if a == b:
        return True
    short, long = sorted((a, b), key=len)
    for i in range(len(long)):
        if long[i].isalpha() and (long[:i] + long[i + 1 :] == short or len(a) == len(b) and a[i].isalpha() and b[i].isalpha() and a[:i] + a[i + 1 :] == b[:i] + b[i + 1 :]):
            return True
    return False


def _expected(rows) -> list[tuple]:
    plain = lambda text: re.sub(r"\s", "", (text or "").lower())
    known = {key: (plain(name), plain(address), re.sub("[^0-9]", "", phone or "")) for key, name, address, phone in rows}
    main = {key: key for key in known}
    for a, b in itertools.combinations(sorted(known), 2):
        x, y = known[a], known[b]
        same = [bool(x[k] and y[k]) and (_near(x[k], y[k]) if k < 2 else x[k] == y[k]) for k in range(3)]
        if sum(same) >= 2:
            low, high = sorted((main[a], main[b]))
            main = {key: low if value == high else value for key, value in main.items()}
    return sorted((key, value, Counter(main.values())[value]) for key, value in main.items())


def test_groups_equal_those_of_all_pairs(spark):
    rng, rows = random.Random(5), []
    for key in range(400):  # made-up customers with made-up slips of the pen
        name, address, phone = (rng.choice(["Ann Lee 7", "Bo", "Zoë #12", "a", "Ann Lea 7"]), rng.choice(["Elm St 1", "Elm St 2", "Oak", "x1"]), rng.choice(["12-34", "(12) 34", "999"]))
        for _ in range(rng.randint(0, 2)):
            at, letter = rng.randrange(len(name) + 1), rng.choice("abz1 ")
            name = name[:at] + rng.choice(["", letter]) + name[at + rng.randint(0, 1) :]
            at = rng.randrange(len(address) + 1)
            address = address[:at] + rng.choice(["", letter]) + address[at + rng.randint(0, 1) :]
        tail = f" {rng.randrange(40)}"
        rows.append((key, rng.choice([name + tail, name.upper() + tail, None]), rng.choice([address + tail, address + tail, "", None]), rng.choice([phone + tail, None])))
    found = duplicates.duplicate_customers(spark.createDataFrame(rows, "customer_key long, customer_name string, customer_address string, customer_phone string"))
    expected = _expected(rows)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert len({row[1] for row in expected}) < 380


def test_every_customer_is_listed_once(spark, odd):
    customers = jobs.current_customers(spark, odd)
    found = jobs.duplicate_customers(spark, odd).collect()
    assert sorted(r[0] for r in found) == sorted(r[0] for r in customers.select("customer_key").collect())
    main = {r[0]: r[1] for r in found}
    assert all(main[value] == value for value in main.values())


def test_long_chains_and_stars_are_one_group(spark):
    edges = [(k, k + 1) for k in range(1, 200)] + [(500, 500 + k) for k in range(1, 50)] + [(7, 7), (900, 900)]
    random.Random(1).shuffle(edges)
    found = {r["id"]: r["main"] for r in groups.linked_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 201)} | {k: 500 for k in range(500, 550)}
    assert groups.linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0
