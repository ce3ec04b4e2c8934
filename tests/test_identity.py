import random

from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids
from adlens.operators import identity
from adlens.operators.apps import app_dictionary
from tests.helpers import catalog, empty_cache, make_events, words


def _components(spark, edges, vertices=None):
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "id string") if vertices is not None else None
    out = identity.connected_components(e, v).collect()
    return {r["id"]: r["component"] for r in out}


def _union_find(edges, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for v in vertices:
        find(v)
    return {x: find(x) for x in parent}


def test_graph_fixture(spark):
    pairs = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (44, 138), (21, 138), (5, 158), (7, 158)]
    edges = [(f"{a:03d}", f"{b:03d}") for a, b in pairs]
    got = _components(spark, edges)
    groups = {}
    for node, comp in got.items():
        groups.setdefault(comp, set()).add(int(node))
    assert groups == {"001": {1, 2, 6, 9, 16, 21, 44, 133, 138}, "005": {5, 7, 158}}


def test_shapes(spark):
    assert _components(spark, []) == {}
    assert _components(spark, [], ["x"]) == {"x": "x"}
    cycle = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "b"), ("b", "b")]
    assert _components(spark, cycle) == {"a": "a", "b": "a", "c": "a"}
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(1000)]
    got = _components(spark, chain)
    assert len(got) == 1001 and set(got.values()) == {"n0000"}
    star = [("hub", f"leaf{i}") for i in range(500)]
    got = _components(spark, star)
    assert set(got.values()) == {"hub"} and len(got) == 501


def test_matches_union_find_on_random_graphs(spark):
    rng = random.Random(7)
    for _ in range(3):
        nodes = [f"v{i}" for i in range(rng.randint(20, 120))]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(rng.randint(5, 100))]
        assert _components(spark, edges, nodes) == _union_find(edges, nodes)


def test_identity_fixture(spark):
    rows = [dict(imei="1", mac="m"), dict(mac="m", idfa="f"), dict(idfa="f"), dict(imei="Aa"), dict(imei="BB")]
    events = make_events(spark, [dict(r, keywords="car") for r in rows])
    args = (app_dictionary(catalog(spark, [])), words(spark, []), empty_cache(spark))
    lists = identity.id_list_tag_totals(events, *args).where(F.col("tag") == "Kcar").collect()
    assert len(lists) == 5
    prof = identity.unified_profiles(events, *args).where(F.col("tag") == "Kcar").collect()
    assert {r["component"]: r["weight"] for r in prof} == {"ID: f": 3, "IM: Aa": 1, "IM: BB": 1}
    members = {r["component"]: (r["members"], r["n_events"]) for r in identity.component_members(events).collect()}
    assert members["ID: f"] == (["ID: f", "IM: 1", "MC: m"], 3)
    rows = sorted(map(tuple, identity.component_member_rows(events).collect()))
    assert rows == sorted((c, m, n) for c, (ms, n) in members.items() for m in ms)


def test_id_list_totals_have_short_keys(spark):
    """Every tag row is shuffled with the key of its list."""
    events = make_events(spark, [dict(imei="1", mac="2"), dict(imei="2", mac="1"), dict()])
    keys = [r[0] for r in events.select(identity._list_key(all_user_ids())).collect()]
    assert [k and len(k) for k in keys] == [16, 16, None] and keys[0] != keys[1]


def test_id_list_totals_shuffle_lists_once(spark):
    events = make_events(spark, [dict(imei="1", mac="2")])
    out = identity.id_list_tag_totals(events, app_dictionary(catalog(spark, [])), words(spark, []), empty_cache(spark))
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Tag rows are shuffled for their sum and for the join, lists not again after they are grouped.
    assert plan.count("Exchange hashpartitioning(key#") == 2


def test_overloaded_ids(spark):
    rows = [dict(imei="000", mac=f"m{i}") for i in range(60)] + [dict(imei="x", mac="y")]
    out = identity.overloaded_ids(make_events(spark, rows), 50).collect()
    assert [(r["id"], r["n_rows"], r["n_linked"]) for r in out] == [("IM: 000", 60, 60)]
    # Repeated events add rows but no partners, however many there are.
    rows = rows[:49] * 2 + [dict(imei="000")]
    assert identity.overloaded_ids(make_events(spark, rows), 50).count() == 0
    out = identity.overloaded_ids(make_events(spark, rows), 49).collect()
    assert [(r["id"], r["n_rows"], r["n_linked"]) for r in out] == [("IM: 000", 99, 49)]


def _shared_ids(spark):
    """Events made up for the test: IDs in many lists with few partners, repeats and empty lists."""
    rows = [dict(imei="x", mac=a, idfa=b) for a in "abc" for b in "de"] * 2 + [dict(imei="x"), dict(mac="x", idfa="x"), dict(imei=None)]
    return make_events(spark, rows + [dict()])


def test_overloaded_ids_join_lists_without_a_shuffle(spark):
    plan = identity.overloaded_ids(_shared_ids(spark), 5)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_overloaded_ids_do_not_depend_on_the_join(spark, monkeypatch):
    expected = {0: 8, 1: 8, 3: 6, 4: 3, 5: 1, 6: 0}
    for size in (identity.BUSY_BYTES, 0):
        monkeypatch.setattr(identity, "BUSY_BYTES", size)
        for least, n in expected.items():
            out = sorted(map(tuple, identity.overloaded_ids(_shared_ids(spark), least).collect()))
            assert len(out) == n, (size, least, out)
            assert least > 5 or ("IM: x", 13, 5) in out


def test_profile_weight_is_conserved(spark, sf001):
    base = sf001
    events = spark.read.parquet(f"{base}/bid_events.parquet")
    args = (app_dictionary(spark.read.parquet(f"{base}/app_catalog_lines.parquet")),
            spark.read.parquet(f"{base}/stop_words.parquet"), spark.read.parquet(f"{base}/area_cache.parquet"))
    a = identity.id_list_tag_totals(events, *args).groupBy("tag").agg(F.sum("weight").alias("w"))
    b = identity.unified_profiles(events, *args).groupBy("tag").agg(F.sum("weight").alias("w"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_component_attributes_fixture(spark):
    ages = {1: 35, 2: 34, 6: 31, 9: 30, 133: 30, 138: 36, 16: 35, 44: 27, 21: 28, 5: 60, 7: 55, 158: 55}
    vertices = spark.createDataFrame([(f"{i:03d}", f"v{i}", a) for i, a in ages.items()], "id string, name string, age int")
    pairs = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (44, 138), (21, 138), (5, 158), (7, 158)]
    edges = spark.createDataFrame([(f"{a:03d}", f"{b:03d}", 0) for a, b in pairs], "src string, dst string, attr int")
    out = {r["component"]: [m["name"] for m in r["members"]]
           for r in identity.component_attributes(vertices, edges).collect()}
    assert out == {"001": ["v1", "v2", "v6", "v9", "v16", "v21", "v44", "v133", "v138"],
                   "005": ["v5", "v7", "v158"]}


def test_profiles_do_not_depend_on_partitioning(spark, sf001):
    events = spark.read.parquet(f"{sf001}/bid_events.parquet")
    args = (app_dictionary(spark.read.parquet(f"{sf001}/app_catalog_lines.parquet")),
            spark.read.parquet(f"{sf001}/stop_words.parquet"), spark.read.parquet(f"{sf001}/area_cache.parquet"))
    a = identity.unified_profiles(events, *args)
    b = identity.unified_profiles(events.repartition(5, "cityname"), *args)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
