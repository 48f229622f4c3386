"""Resubmission chains equal connected components found by a plain
union-find over the same typed rows."""

from __future__ import annotations

from claimsieve.plans import reports


def _components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for claim, key in rows:
        find(claim)
        if key in by_key:
            a, b = find(claim), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = claim
    groups = {}
    for claim in parent:
        groups.setdefault(find(claim), set()).add(claim)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_chains_match_union_find(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        typed = reports.claims_typed(spark, folder).where(
            "claim_id IS NOT NULL AND patient_id IS NOT NULL AND service_date_dt IS NOT NULL "
            "AND icd10_code IS NOT NULL AND paid_amount_amt IS NOT NULL"
        )
        rows = [
            (r["claim_id"], (r["patient_id"], r["service_date_dt"], r["icd10_code"], r["paid_amount_amt"]))
            for r in typed.collect()
        ]
        want = _components(rows)
        got = {r["claim_id"]: (r["chain_id"], r["chain_size"]) for r in reports.resubmission_chains(spark, folder).collect()}
        assert got == want
