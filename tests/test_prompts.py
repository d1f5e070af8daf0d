"""Tag baskets against a plain-Python walk of the rules; batch generation with a stub."""

from __future__ import annotations

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from bookpulse.plans import jobs
from tests.conftest import rows_of

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def brute_baskets(rows):
    """rows: (user_id, ts, seq, raw_tag). Walk each user's picks in (ts, seq) order."""
    out = []
    by_user = {}
    for user, ts, seq, raw in rows:
        by_user.setdefault(user, []).append((ts, seq, raw))
    for user, picks in by_user.items():
        baskets = []
        last_add = None
        for ts, seq, raw in sorted(picks, key=lambda p: (p[0], p[1])):
            if raw is None:
                continue
            t = raw.strip(WS)
            if not t:
                continue
            m = re.fullmatch(r"(.*?)（(.*)）", t, flags=re.S)
            tag, note = (m.group(1).strip(WS), m.group(2).strip(WS)) if m else (t, None)
            if last_add is None or ts - last_add >= timedelta(minutes=30):
                baskets.append({"first": ts, "last": ts, "items": []})
            cur = baskets[-1]
            if any(i[0] == tag for i in cur["items"]):
                continue
            cur["items"].append((tag, note))
            cur["last"] = ts
            last_add = ts
        for n, b in enumerate(baskets, start=1):
            out.append((
                user, n, b["first"], b["last"],
                [t for t, nt in b["items"] if not nt],
                [{"tag": t, "info": nt} for t, nt in b["items"] if nt],
            ))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_baskets_match_walk(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = jobs.tag_baskets_job(spark, tables).collect()
    raw = pq.read_table(f"{tables}/tag_picks.parquet").to_pylist()
    want = brute_baskets([(r["user_id"], r["ts"].replace(tzinfo=None), r["seq"], r["raw_tag"]) for r in raw])
    assert rows_of(got) == rows_of(want)


def test_generate_batch_captures_failures(spark, sf_dir):
    calls = []

    def stub(prompt: str) -> str:
        # Made-up generator for the test: fails on every third prompt by length.
        if len(prompt) % 3 == 0:
            raise RuntimeError("model unavailable")
        if len(prompt) % 3 == 1:
            return "" if len(prompt) % 2 else {"text": "not a string"}
        return "draft:" + prompt[:10]

    out = jobs.generate_batch_job(spark, sf_dir, generator=stub)
    rows = out.collect()
    accepted = jobs.build_prompts_job(spark, sf_dir).where("reject_reason IS NULL").count()
    assert len(rows) == accepted == len({r.task_id for r in rows})
    for r in rows:
        assert r.updated_at >= r.created_at
        if r.status == "completed":
            assert r.content.startswith("draft:") and r.error is None
        else:
            assert r.status == "failed" and r.content is None and r.error
    assert not calls
