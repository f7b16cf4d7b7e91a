import re

import numpy as np
import xxhash

from timecover.llm.components import components
from timecover.llm.simhash import near_copies, near_links, one_of_each_group, simhash_groups


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, near):
    """Smallest member of each node's component, by brute force."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            low = min(root[b] for b in nodes if near(a, b))
            if low < root[a]:
                root[a], changed = low, True
    return root


def test_fingerprints_and_groups_match_brute_force(docs, rows):
    prints = {t: fingerprint(t) for _, t in rows}
    root = groups_of(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 4)
    lowest = {}
    for i, t in rows:
        if i is not None:
            group = root[prints[t]]
            lowest[group] = min(i, lowest.get(group, i))
    want = sorted((str(i), prints[t], str(lowest.get(root[prints[t]]))) for i, t in rows)
    got = sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in near_copies(docs).collect())
    assert got == want


def test_close_fingerprints_link_at_any_bits_and_in_split_groups(spark, monkeypatch):
    monkeypatch.setattr("timecover.llm.simhash.GROUP_PART", 8)
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 2**63, 12)]
    values = set(base)
    for value in base[:6]:  # chains of near values, up to four bits apart
        for _ in range(12):
            for bit in rng.choice(64, rng.integers(1, 5), replace=False):
                value ^= 1 << int(bit)
            values.add(value)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {r.node: r.component for r in components(near_links(prints)).collect()}
    want = groups_of(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    assert all(got.get(v, v) == want[v] for v in signed)


def test_one_row_of_each_group_stays(docs, no_docs, rows):
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    n_groups = len({r.fingerprint for r in near_copies(docs).collect()})
    assert kept.count() <= n_groups
    ids = [r.doc_id for r in kept.collect()]
    assert 3 in ids and not set(range(50, 55)) & set(ids) and ids.count(7) == 1
    assert one_of_each_group(no_docs).count() == 0


def test_query_writes_hexadecimal_digits(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in simhash_groups(spark, str(tmp_path)).collect())
