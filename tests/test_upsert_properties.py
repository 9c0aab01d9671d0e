"""upsert_dimension against a plain Python merge on random small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstar.operators.upsert import upsert_dimension

names = st.one_of(st.none(), st.sampled_from(["Action", "action", "Drama", "Drama ", "Ação"]))
tables = st.dictionaries(st.integers(min_value=1, max_value=12), names, max_size=8)


def python_merge(target: dict, source: dict) -> dict:
    out = {}
    for k in set(target) | set(source):
        if k in source and (k not in target or target[k] != source[k]):
            out[k] = (source[k], "inserted" if k not in target else "updated")
        else:
            out[k] = (target[k], "kept")
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=tables, source=tables)
def test_upsert_matches_python_merge(spark, target, source):
    t = spark.createDataFrame(sorted(target.items()), "id long, nome string")
    s = spark.createDataFrame(sorted(source.items()), "id long, nome string")
    merged = upsert_dimension(t, s, with_action=True)
    got = {r.id: (r.nome, r.action) for r in merged.collect()}
    assert got == python_merge(target, source)
    again = upsert_dimension(merged.drop("action"), s, with_action=True)
    assert {r.action for r in again.collect()} <= {"kept"}
