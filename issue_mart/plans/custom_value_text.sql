-- Text of each stored custom value: the first filled of its string, number,
-- text and date slots. Numbers use the shortest round-tripping decimal, in
-- exponent form when the decimal exponent is below -4 or at least 15.
SELECT
    id,
    COALESCE(
        stringvalue,
        CASE
            WHEN numbervalue IS NULL THEN NULL
            WHEN numbervalue = 0 THEN CASE WHEN signbit(numbervalue) THEN '-0' ELSE '0' END
            WHEN abs(numbervalue) >= 1e15 AND abs(numbervalue) < 1e16 THEN
                (CASE WHEN numbervalue < 0 THEN '-' ELSE '' END)
                || left(rtrim(replace(regexp_replace(CAST(abs(numbervalue) AS VARCHAR), '\.0$', ''), '.', ''), '0'), 1)
                || CASE
                       WHEN length(rtrim(replace(regexp_replace(CAST(abs(numbervalue) AS VARCHAR), '\.0$', ''), '.', ''), '0')) > 1
                       THEN '.' || substr(rtrim(replace(regexp_replace(CAST(abs(numbervalue) AS VARCHAR), '\.0$', ''), '.', ''), '0'), 2)
                       ELSE ''
                   END
                || 'e+15'
            ELSE regexp_replace(CAST(numbervalue AS VARCHAR), '\.0$', '')
        END,
        textvalue,
        regexp_replace(strftime(datevalue, '%Y-%m-%d %H:%M:%S.%f'), '\.?0*$', '')
    ) AS value
FROM customfieldvalue
