"""The matchers against a brute-force reading of their rules on random rows."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curbline.operators import build_street_index, ceiling_intervals, ceiling_keys, ceiling_lookup, match_all_ranges, match_first_range

STREETS = ["OAK ST", "OAK", "Oak St", "ELM RD", "PINE"]
NUMBER_TEXT = st.one_of(
    st.integers(min_value=-40, max_value=400).map(str),
    st.integers(min_value=0, max_value=10**9).map(str),  # far wider than the bucket grid
    st.sampled_from(["", "REAR", "12-05", "1-99", "12A", "12.5", " 7 ", "99999999999999999999999", "-0"]),
    st.none(),
)
SEGMENT = st.tuples(st.sampled_from(STREETS), st.sampled_from(STREETS), NUMBER_TEXT, NUMBER_TEXT, NUMBER_TEXT, NUMBER_TEXT, st.sampled_from(["1", "3"]))
TICKET = st.tuples(st.sampled_from(["NY", "K", "BX", None]), NUMBER_TEXT, st.sampled_from(STREETS + [None]))


def as_int(s):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.[0-9]*)?\s*", s or "")
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def digits(s):
    d = re.sub(r"[^0-9]", "", s or "")
    return int(d) if d and int(d) < 2**63 else None


def brute(segments, tickets):
    all_pairs, first, ceiling = Counter(), {}, {}
    boro = {"NY": 1, "K": 3, "BX": 2}
    for t_id, (county, house, street) in enumerate(tickets):
        h1 = as_int(house)
        for line, (full, short, ll, lh, rl, rh, b) in enumerate(segments):
            names = {full, short}
            if street in names and h1 is not None:
                odd = h1 % 2 == 1 if h1 >= 0 else (-h1) % 2 == 1
                if odd and h1 >= 0:
                    ok = as_int(ll) is not None and as_int(lh) is not None and as_int(ll) <= h1 <= as_int(lh)
                elif not odd:
                    ok = as_int(rl) is not None and as_int(rh) is not None and as_int(rl) <= h1 <= as_int(rh)
                else:
                    ok = False
                if ok:
                    all_pairs[(t_id, str(line + 100))] += 1
        h2 = digits(house)
        if h2 is not None and street is not None:
            for line, (full, short, ll, lh, rl, rh, b) in enumerate(segments):
                dz = lambda s: digits(s) if digits(s) is not None else 0
                lo, hi = (dz(ll), dz(lh)) if h2 % 2 == 1 else (dz(rl), dz(rh))
                if full == street and lo <= h2 <= hi:
                    first[t_id] = str(line + 100)
                    break
        if h2 is not None and county in boro and street is not None:
            best = None
            for line, (full, short, ll, lh, rl, rh, b) in enumerate(segments):
                if int(b) != boro[county] or full.upper() != street.upper():
                    continue
                bound = digits(lh) if h2 % 2 == 1 else digits(rh)
                if bound is not None and bound >= h2:
                    key = (bound, line)
                    if best is None or key < best[0]:
                        best = (key, str(line + 100))
            if best is not None:
                ceiling[t_id] = best[1]
    return all_pairs, first, ceiling


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(SEGMENT, min_size=1, max_size=8), st.lists(TICKET, min_size=1, max_size=12))
def test_matchers_equal_brute_force(spark, segments, tickets):
    cl = spark.createDataFrame(
        [(line + 100, line, b, full, short, ll, lh, rl, rh) for line, (full, short, ll, lh, rl, rh, b) in enumerate(segments)],
        "physical_id bigint, line_no bigint, borocode string, full_stree string, st_name string, "
        "l_low_hn string, l_high_hn string, r_low_hn string, r_high_hn string",
    )
    tk = spark.createDataFrame(
        [(i, c, h, s) for i, (c, h, s) in enumerate(tickets)],
        "summons_number bigint, violation_county string, house_number string, street_name string",
    )
    all_pairs, first, ceiling = brute(segments, tickets)

    got_pairs = Counter((r.summons_number, r.physical_id) for r in match_all_ranges(tk, cl).collect())
    assert got_pairs == all_pairs
    got_first = {r.summons_number: r.physical_id for r in match_first_range(tk, cl).collect()}
    assert got_first == first
    keyed = ceiling_keys(tk).where("borough is not null and house is not null")
    iv = ceiling_intervals(build_street_index(cl), ("bound", "seg_order"))
    got_ceiling = {r.summons_number: r.physical_id for r in ceiling_lookup(keyed, iv).collect()}
    assert got_ceiling == ceiling
