import pytest

from hydrospark.functions import stats
from hydrospark.operators import trends as T
from hydrospark.sources.responses import decode_responses


def test_rank_statistics_examples():
    assert stats.kendall_tau_b([1, 2, 3, 4, 5], [1, 3, 2, 5, 4]) == (pytest.approx(0.6), pytest.approx(0.23333, abs=1e-4))
    assert stats.kendall_tau_b([1, 2, 3, 4], [1, 2, 2, 3])[0] == pytest.approx(0.9129, abs=1e-4)
    assert stats.theil_sen([1, 2, 3, 4, 5], [1, 3, 2, 5, 4]) == pytest.approx(0.875)
    assert stats.spearman_p(0.8, 5) == pytest.approx(0.1041, abs=1e-3)
    assert stats.kendall_tau_b([1], [2]) == (None, None)


def test_grouped_trend_and_spearman(spark):
    rows = [("a", float(x), float(y)) for x, y in zip(range(1, 6), [1, 3, 2, 5, 4])]
    rows += [("b", 1.0, None)]
    series = spark.createDataFrame(rows, "series string, x double, y double")
    out = {r["series"]: r for r in T.kendall_trend(series).collect()}
    assert out["a"]["tau"] == pytest.approx(0.6) and out["a"]["label"] == "none"
    assert out["b"]["n"] == 0 and out["b"]["tau"] is None
    slope = {r["series"]: r["slope"] for r in T.theil_sen_slope(series).collect()}
    assert slope["a"] == pytest.approx(0.875) and slope["b"] is None
    pairs = spark.createDataFrame([("all", float(x), float(y)) for x, y in zip(range(1, 6), [1, 3, 2, 5, 4])],
                                  "scope string, x double, y double")
    r = T.spearman(pairs).collect()[0]
    assert r["rho"] == pytest.approx(0.8) and r["p"] == pytest.approx(0.1041, abs=1e-3)


def test_response_shapes(spark):
    # Made-up response bodies for the test: a list, a lone object, no data, a gateway error, a cut-off body.
    bodies = [
        '{"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [{"a": 1.5}, {"a": "2"}]}, '
        '"totalCount": 2}}}',
        '{"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": {"a": "x"}}, "totalCount": 1}}}',
        '{"response": {"header": {"resultCode": "03"}, "body": {"totalCount": 0}}}',
        '<r><returnReasonCode>22</returnReasonCode></r>',
        '{"OpenAPI_ServiceResponse": {"cmmMsgHeader": {"returnReasonCode": "31"}}}',
        '{"response": {"header": {"resultCode": "12"}}}',
        '{"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [{"a"',
        "",
    ]
    df = spark.createDataFrame([("/op", {"b": "2", "a": "1"}, 200, b) for b in bodies],
                               "op string, params map<string,string>, status int, body string")
    out = decode_responses(df).collect()
    outcomes = sorted((r["outcome"], r["total_count"], r["item"]["a"] if r["item"] else None) for r in out)
    assert outcomes == sorted([
        ("ok", 2, "1.5"), ("ok", 2, "2"), ("ok", 1, "x"), ("ok", 0, None), ("quota_exceeded", None, None),
        ("unauthorized", None, None), ("result_12", None, None), ("bad_json", None, None),
        ("empty_body", None, None)])
    assert {r["request"] for r in out} == {"a=1&b=2"}
