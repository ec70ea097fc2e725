"""Per-record views, quality reports, history, clusters and late records against brute-force Python."""

import collections
import hashlib
import os

import pandas as pd
import pytest

from starloom import jobs
from tests import model

SETS = ["odd", "sf0.01"]


def _dir(data_root, which):
    return os.path.join(data_root, which)


_CACHE = {}


def records(data_root, which):
    """Model records, each position once: (p, o, ts, value, status, fields, reason)."""
    if which in _CACHE:
        return _CACHE[which]
    df = pd.read_parquet(os.path.join(_dir(data_root, which), "sale_messages.parquet"))
    seen = {}
    for r in df.itertuples(index=False):
        value = r.msg_value if isinstance(r.msg_value, str) else None
        ts = r.msg_timestamp.to_pydatetime().replace(tzinfo=None)
        key = (int(r.msg_partition), int(r.msg_offset))
        status, f = model.decode(value)
        seen[key] = (key[0], key[1], ts, value, status, f, model.reason(status, f))
    _CACHE[which] = list(seen.values())
    return _CACHE[which]


def loaded(data_root, which):
    return [r for r in records(data_root, which) if r[6] is None]


def got(spark, data_root, which, name):
    return [tuple(r) for r in getattr(jobs, name)(spark, _dir(data_root, which)).collect()]


@pytest.mark.parametrize("which", SETS)
def test_rejects(spark, data_root, which):
    expected = [(p, o, reason) for p, o, _, _, _, _, reason in records(data_root, which) if reason]
    assert sorted(got(spark, data_root, which, "reject_bad_records")) == sorted(expected)


@pytest.mark.parametrize("which", SETS)
def test_per_record_views(spark, data_root, which):
    recs = [r for r in records(data_root, which) if r[4] is None]
    exp_ids = sorted((p, o, model.sale_id(f)) for p, o, _, _, _, f, _ in recs)
    assert sorted(got(spark, data_root, which, "resolve_sale_id")) == exp_ids
    exp_keys = sorted((p, o, model.entity(f.get("sale_customer_id")), model.entity(f.get("sale_seller_id")),
                       model.entity(f.get("sale_product_id"))) for p, o, _, _, _, f, _ in recs)
    assert sorted(got(spark, data_root, which, "entity_keys")) == exp_keys
    exp_dates = sorted((p, o, model.sale_date(f.get("sale_date"))) for p, o, _, _, _, f, _ in recs)
    assert sorted(got(spark, data_root, which, "parse_sale_dates")) == exp_dates
    exp_ints = sorted((p, o, model.lenient_integral(f.get("customer_age"), 32),
                       model.lenient_integral(f.get("sale_quantity"), 32),
                       model.lenient_integral(f.get("product_quantity"), 32),
                       model.lenient_integral(f.get("product_reviews"), 64)) for p, o, _, _, _, f, _ in recs)
    assert sorted(got(spark, data_root, which, "coerce_integer_columns")) == exp_ints
    exp_dbl = model.norm_rows((p, o, *[model.lenient_double(f.get(c)) for c in
                                       ("product_price", "product_weight", "product_rating", "sale_total_price")])
                              for p, o, _, _, _, f, _ in recs)
    assert model.norm_rows(got(spark, data_root, which, "coerce_double_columns")) == exp_dbl
    exp_money = model.norm_rows((p, o, model.money(model.lenient_double(f.get("sale_total_price"))))
                                for p, o, _, _, _, f, reason in recs if reason != "bad_total")
    assert model.norm_rows(got(spark, data_root, which, "coerce_money_column")) == exp_money
    exp_store = sorted((p, o, model.store_key(f.get("store_name"), f.get("store_phone"), f.get("store_email")))
                       for p, o, _, _, _, f, _ in recs)
    assert sorted(got(spark, data_root, which, "store_keys")) == exp_store
    exp_sup = sorted((p, o, model.supplier_key(f.get("supplier_email"), f.get("supplier_name")))
                     for p, o, _, _, _, f, _ in recs)
    assert sorted(got(spark, data_root, which, "supplier_keys")) == exp_sup


@pytest.mark.parametrize("which", SETS)
def test_collision_and_change_reports(spark, data_root, which):
    recs = loaded(data_root, which)
    by_sale = collections.defaultdict(list)
    for p, o, ts, v, _, f, _ in recs:
        by_sale[model.sale_id(f)].append(((ts, p, o), f))
    exp = sorted((sid, len(rs), len({(f.get("stream_file_index"), f.get("id")) for _, f in rs}))
                 for sid, rs in by_sale.items() if len({(f.get("stream_file_index"), f.get("id")) for _, f in rs}) > 1)
    assert sorted(got(spark, data_root, which, "sale_id_collision_report")) == exp

    exp_over = []
    for sid, rs in by_sale.items():
        if len(rs) < 2:
            continue
        cands = [(o, next(row for t, k, row in model.rows_of(f, model.typed(f)) if t == "fact_sales")) for o, f in rs]
        final = max(cands)[1]
        versions = len({c for _, c in cands})
        exp_over.append((sid, len(rs), versions, versions > 1, final[1] == max(c[1] for _, c in cands)))
    assert sorted(got(spark, data_root, which, "overwritten_sales")) == sorted(exp_over)

    by_store = collections.defaultdict(list)
    for _, _, _, _, _, f, _ in recs:
        by_store[model.store_key(f.get("store_name"), f.get("store_phone"), f.get("store_email"))].append(
            (f.get("store_name") or "", f.get("store_phone") or "", f.get("store_email") or ""))
    exp_store = sorted((k, len(set(v)), len(v)) for k, v in by_store.items() if len(set(v)) > 1)
    assert sorted(got(spark, data_root, which, "store_key_collision_report")) == exp_store

    by_sup = collections.defaultdict(list)
    for _, _, _, _, _, f, _ in recs:
        if not f.get("supplier_email"):
            by_sup[model.supplier_key(f.get("supplier_email"), f.get("supplier_name"))].append(f.get("supplier_name"))
    exp_sup = sorted((k, len(v), len(set(v))) for k, v in by_sup.items())
    assert sorted(got(spark, data_root, which, "supplier_fallback_keys")) == exp_sup

    by_cust = collections.defaultdict(list)
    for _, _, _, _, _, f, _ in recs:
        row = next(row for t, k, row in model.rows_of(f, model.typed(f)) if t == "dim_customer")
        by_cust[row[0]].append(row[1:])
    exp_cust = sorted((c, len(v), len(set(v)), len({x[3] for x in v})) for c, v in by_cust.items() if len(set(v)) > 1)
    assert sorted(got(spark, data_root, which, "customer_attribute_changes")) == exp_cust


@pytest.mark.parametrize("which", SETS)
def test_customer_history(spark, data_root, which):
    by_cust = collections.defaultdict(list)
    for p, o, ts, _, _, f, _ in loaded(data_root, which):
        row = next(row for t, k, row in model.rows_of(f, model.typed(f)) if t == "dim_customer")
        by_cust[row[0]].append(((ts, p, o), ts, row[1:]))
    expected = []
    for cid, rs in by_cust.items():
        rs.sort()
        runs = []
        for _, ts, attrs in rs:
            if not runs or runs[-1][1] != attrs:
                runs.append([ts, attrs])
        for i, (ts, attrs) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            expected.append((cid, i + 1, *attrs, ts, nxt, nxt is None))
    assert model.norm_rows(got(spark, data_root, which, "customer_history")) == model.norm_rows(expected)


@pytest.mark.parametrize("which", SETS)
def test_email_clusters(spark, data_root, which):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = collections.defaultdict(set)
    for _, _, _, _, _, f, _ in loaded(data_root, which):
        email = f.get("customer_email")
        if email:
            cid = model.entity(f.get("sale_customer_id"))
            parent.setdefault(cid, cid)
            by_email[email.strip(" \t\n\x0b\x0c\r").lower()].add(cid)
    for ids in by_email.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    expected = sorted((n, min(ms), len(ms)) for ms in comps.values() for n in ms)
    assert sorted(got(spark, data_root, which, "customer_email_clusters")) == expected


@pytest.mark.parametrize("which", SETS)
def test_late_and_resent(spark, data_root, which):
    recs = records(data_root, which)
    expected = []
    for part in {r[0] for r in recs}:
        rows = sorted((o, ts) for p, o, ts, *_ in recs if p == part)
        best = None
        for o, ts in rows:
            if best is not None and ts < best:
                expected.append((part, o, ts, (best - ts).total_seconds()))
            best = ts if best is None else max(best, ts)
    assert model.norm_rows(got(spark, data_root, which, "late_messages")) == model.norm_rows(expected)

    by_text = collections.defaultdict(list)
    for p, o, ts, v, *_ in recs:
        if v is not None:
            by_text[hashlib.sha256(v.encode()).hexdigest()].append((ts, p, o))
    exp_resent = sorted((min(v)[1], min(v)[2], len(v)) for v in by_text.values() if len(v) > 1)
    assert sorted(got(spark, data_root, which, "resent_messages")) == exp_resent


@pytest.mark.parametrize("which", SETS)
def test_dimension_change_counts(spark, data_root, which):
    versions = collections.defaultdict(lambda: collections.defaultdict(set))
    for _, _, _, _, _, f, _ in loaded(data_root, which):
        for name, key, row in model.rows_of(f, model.typed(f)):
            if name != "fact_sales":
                versions[name][key].add(row[1:])
    expected = [(t, len(keys), sum(1 for v in keys.values() if len(v) > 1), sum(len(v) for v in keys.values()))
                for t, keys in versions.items()]
    assert sorted(got(spark, data_root, which, "dimension_change_counts")) == sorted(expected)


@pytest.mark.parametrize("which", SETS)
def test_field_profile_and_file_counts(spark, data_root, which):
    decoded = [(p, o, ts, v, f) for p, o, ts, v, status, f, _ in records(data_root, which) if status is None]
    expected = []
    for field in model.MESSAGE_FIELDS:
        vals = [f.get(field) for *_, f in decoded]
        texts = [v for v in vals if v is not None]
        expected.append((
            field, len(vals), len(vals) - len(texts), sum(1 for v in texts if v == ""),
            sum(1 for v in texts if v and (v[0] <= " " or v[-1] <= " ")),
            sum(1 for v in texts if any(ord(ch) > 0x7F for ch in v)),
            len(set(texts)), max((len(v) for v in texts), default=None),
        ))
    assert sorted(got(spark, data_root, which, "message_field_profile")) == sorted(expected)

    groups_ = collections.defaultdict(list)
    for p, o, ts, v, f in decoded:
        groups_[model.lenient_integral(f.get("stream_file_index"), 64)].append(((ts, p, o), v, model.sale_id(f)))
    exp = []
    for idx, rs in groups_.items():
        seen, resent = set(), 0
        for _, v, _ in sorted(rs):
            resent += v in seen
            seen.add(v)
        exp.append((idx, len(rs), len({s for *_, s in rs}), resent))
    assert sorted(got(spark, data_root, which, "message_counts_per_file"), key=repr) == sorted(exp, key=repr)


@pytest.mark.parametrize("which", SETS)
def test_decode_clean_and_undated(spark, data_root, which):
    df = pd.read_parquet(os.path.join(_dir(data_root, which), "sale_messages.parquet"))
    expected = []
    for r in df.itertuples(index=False):
        value = r.msg_value if isinstance(r.msg_value, str) else None
        status, f = model.decode(value)
        if status is None:
            ts = r.msg_timestamp.to_pydatetime().replace(tzinfo=None)
            expected.append((int(r.msg_partition), int(r.msg_offset), ts, *[f.get(k) for k in model.MESSAGE_FIELDS]))
    assert model.norm_rows(got(spark, data_root, which, "json_decode")) == model.norm_rows(expected)

    decodable = [r for r in records(data_root, which) if r[4] is None]
    text_fields = [c for c in jobs.clean_text_columns(spark, _dir(data_root, which)).columns[2:]]
    exp_text = [(p, o, *[model.text(f.get(c)) for c in text_fields]) for p, o, _, _, _, f, _ in decodable]
    assert model.norm_rows(got(spark, data_root, which, "clean_text_columns")) == model.norm_rows(exp_text)
    exp_dates = []
    for p, o, _, _, _, f, _ in decodable:
        d = model.sale_date(f.get("sale_date"))
        exp_dates.append((p, o, d.year * 10000 + d.month * 100 + d.day, d, d.year, d.month, d.day))
    assert sorted(got(spark, data_root, which, "date_keys")) == sorted(exp_dates)

    winners = {}
    for p, o, ts, _, _, f, _ in sorted(loaded(data_root, which), key=lambda r: (r[2], r[0], r[1])):
        winners[model.sale_id(f)] = f
    exp_undated = [(sid, f.get("sale_date")) for sid, f in winners.items()
                   if model.sale_date(f.get("sale_date")) == model.DEFAULT_DATE]
    assert sorted(got(spark, data_root, which, "undated_sales"), key=repr) == sorted(exp_undated, key=repr)


def test_merge_into_stored(spark, data_root, tmp_path):
    tables_dir = _dir(data_root, "odd")
    out = str(tmp_path / "merged")
    jobs.star_merge_into_stored(spark, tables_dir, out_dir=out)
    from starloom.operators.star import SPECS
    for name, spec in SPECS.items():
        key = spec.key[0]
        stored = pd.read_parquet(os.path.join(tables_dir, f"wh_{name}.parquet"))
        new = getattr(jobs, name)(spark, tables_dir).toPandas()
        merged = spark.read.parquet(f"{out}/{name}").toPandas()
        new_keys, stored_keys = set(new[key]), set(stored[key].dropna())
        if spec.replace:
            kept = stored[~stored[key].isin(new_keys)]
            assert len(merged) == len(new) + len(kept), name
        else:
            assert len(merged) == len(stored) + len(new_keys - stored_keys), name
        assert set(merged[key].dropna()) == new_keys | stored_keys, name


def test_components_of_a_long_chain(spark, monkeypatch):
    from starloom.operators import clusters
    rounds = []
    checkpoint = clusters.reliable_checkpoint
    monkeypatch.setattr(clusters, "reliable_checkpoint", lambda df: rounds.append(1) or checkpoint(df))
    # A made-up path 0, 1099, 1098, ... 1, a separate pair, links of a node to itself and links without an end.
    path = [0, *range(1099, 0, -1)]
    links = [*zip(path, path[1:]), (5001, 5000), (5001, 5001), (7, 7), (None, 3), (3, None)]
    df = spark.createDataFrame(links, "x long, y long")
    assert dict(map(tuple, clusters.component_labels(df).collect())) == {
        **{i: 0 for i in range(1100)}, 5000: 5000, 5001: 5000}
    assert len(rounds) <= 20


def test_components_through_shared_values(spark):
    from starloom.operators.clusters import connected_components
    edges = [(i, f"l{i}") for i in range(9)] + [(i + 1, f"l{i}") for i in range(8)] + [(100, "x"), (101, "x"), (7, None), (200, "y")]
    df = spark.createDataFrame(edges, "node int, link string")
    labels = dict(map(tuple, connected_components(df, "node", "link").collect()))
    assert labels == {**{i: 0 for i in range(9)}, 100: 100, 101: 100, 200: 200}


def test_hourly_message_rate(spark, data_root):
    recs = records(data_root, "odd")
    late = set()
    for part in {r[0] for r in recs}:
        best = None
        for o, ts in sorted((o, ts) for p, o, ts, *_ in recs if p == part):
            if best is not None and ts < best:
                late.add((part, o))
            best = ts if best is None else max(best, ts)
    per_hour = collections.defaultdict(lambda: [0, 0, 0])
    for p, o, ts, _, _, _, reason in recs:
        cell = per_hour[ts.replace(minute=0, second=0, microsecond=0)]
        cell[0] += 1
        cell[1] += reason is not None
        cell[2] += (p, o) in late
    expected = [(h, *c) for h, c in per_hour.items()]
    assert model.norm_rows(got(spark, data_root, "odd", "stream_hourly_message_rate")) == model.norm_rows(expected)
