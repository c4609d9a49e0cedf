"""Stored API response bodies decoded into item rows and a failure class.

Bodies are parsed with ``try_parse_json`` into a VARIANT, so a malformed or
truncated body is just NULL; fields are read with ``try_variant_get``, which
covers ``item`` arriving as a list, a lone object or not at all without any
per-row Python.  JSON numbers come out as their shortest decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gateway messages and codes, as the service writes them.
QUOTA_TEXT = "LIMITED_NUMBER_OF_SERVICE_REQUESTS_EXCEEDS"
PER_SECOND_TEXT = "LIMITED_NUMBER_OF_SERVICE_REQUESTS_PER_SECOND"
UNAUTHORIZED_TEXTS = ("SERVICE_KEY_IS_NOT_REGISTERED", "SERVICE_ACCESS_DENIED", "SERVICE_KEY_IS_NULL")
UNAUTHORIZED_CODES = ("20", "30", "31", "32")
OK_CODES = ("00", "0", "0000")
NO_DATA_CODE = "03"


def request_text(params: Column) -> Column:
    """Request parameters as sorted ``key=value`` pairs joined by ``&``."""
    pairs = F.transform(F.array_sort(F.map_entries(params)),
                        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))))
    return F.array_join(pairs, "&")


def decode_responses(responses: DataFrame) -> DataFrame:
    """One row per item of each body, or one row with item NULL when a body yields none."""
    body = F.col("body")
    v = F.try_parse_json(body)
    gateway = F.try_variant_get(v, "$.OpenAPI_ServiceResponse.cmmMsgHeader.returnReasonCode", "string")
    is_gateway = F.try_variant_get(v, "$.OpenAPI_ServiceResponse", "variant").isNotNull()
    code = F.coalesce(F.try_variant_get(v, "$.response.header.resultCode", "string"), F.lit("00"))

    def text_has(s: str) -> Column:
        return F.coalesce(F.instr(body, s) > 0, F.lit(False))

    unauthorized = F.lit(False)
    for t in UNAUTHORIZED_TEXTS:
        unauthorized = unauthorized | text_has(t)
    outcome = (
        F.when(F.trim(F.coalesce(body, F.lit(""))) == "", "empty_body")
        .when(text_has(QUOTA_TEXT) | text_has("<returnReasonCode>22<"), "quota_exceeded")
        .when(text_has(PER_SECOND_TEXT) | text_has("<returnReasonCode>23<"), "per_second_limit")
        .when(unauthorized, "unauthorized")
        .when(v.isNull(), "bad_json")
        .when(is_gateway & (gateway == "22"), "quota_exceeded")
        .when(is_gateway & (gateway == "23"), "per_second_limit")
        .when(is_gateway & gateway.isin(*UNAUTHORIZED_CODES), "unauthorized")
        .when(is_gateway, F.concat(F.lit("gateway_"), F.coalesce(gateway, F.lit("None"))))
        .when(code == NO_DATA_CODE, "ok")
        .when(~code.isin(*OK_CODES), F.concat(F.lit("result_"), code))
        .otherwise("ok")
    )
    as_list = F.try_variant_get(v, "$.response.body.items.item", "array<map<string,string>>")
    as_one = F.try_variant_get(v, "$.response.body.items.item", "map<string,string>")
    items = F.coalesce(as_list, F.when(as_one.isNotNull(), F.array(as_one)))
    total = F.coalesce(F.try_variant_get(v, "$.response.body.totalCount", "int"), F.lit(0))
    decoded = responses.select(
        request_text(F.col("params")).alias("request"), "status", outcome.alias("outcome"),
        F.when(outcome == "ok", total).alias("total_count"),
        F.when((outcome == "ok") & (code != NO_DATA_CODE), items).alias("_items"),
    )
    return decoded.select("request", "status", "outcome", "total_count",
                          F.explode_outer("_items").alias("item"))
