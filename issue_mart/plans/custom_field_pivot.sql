-- Per issue, the rendered values of each defined field (ids 10000 to 10044 in these tables).
WITH v AS (
    SELECT v.issue, v.customfield, t.value
    FROM customfieldvalue v
    JOIN customfield f ON f.id = v.customfield
    JOIN ($custom_value_text) t ON t.id = v.id
)
SELECT
    issue AS id,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10000) AS cf_10000,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10001) AS cf_10001,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10002) AS cf_10002,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10003) AS cf_10003,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10004) AS cf_10004,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10005) AS cf_10005,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10006) AS cf_10006,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10007) AS cf_10007,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10008) AS cf_10008,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10009) AS cf_10009,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10010) AS cf_10010,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10011) AS cf_10011,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10012) AS cf_10012,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10013) AS cf_10013,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10014) AS cf_10014,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10015) AS cf_10015,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10016) AS cf_10016,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10017) AS cf_10017,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10018) AS cf_10018,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10019) AS cf_10019,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10020) AS cf_10020,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10021) AS cf_10021,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10022) AS cf_10022,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10023) AS cf_10023,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10024) AS cf_10024,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10025) AS cf_10025,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10026) AS cf_10026,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10027) AS cf_10027,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10028) AS cf_10028,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10029) AS cf_10029,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10030) AS cf_10030,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10031) AS cf_10031,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10032) AS cf_10032,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10033) AS cf_10033,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10034) AS cf_10034,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10035) AS cf_10035,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10036) AS cf_10036,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10037) AS cf_10037,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10038) AS cf_10038,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10039) AS cf_10039,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10040) AS cf_10040,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10041) AS cf_10041,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10042) AS cf_10042,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10043) AS cf_10043,
    list(value ORDER BY value NULLS FIRST) FILTER (WHERE customfield = 10044) AS cf_10044
FROM v GROUP BY issue
