"""DuckDB common table expressions (CTEs) and SQL fragments shared by the reference queries."""

from furrow.functions.numbers import WHITESPACE_PATTERN

STATE_KEY = "lower(trim(state, ' '))"
MODEL_FEATURES = (
    "year",
    "crop_index",
    "area",
    "production",
    "annual_rainfall",
    "kharif_rainfall",
    "soil_moisture_index",
    "soil_quality_index",
)
_READING_MEASURES = MODEL_FEATURES[2:]


def parse_number_sql(expr: str, extra_regex: str = "") -> str:
    """Return SQL that parses decimal or scientific notation, or a match of `extra_regex`, as a double."""
    pattern = rf"(?i)^{WHITESPACE_PATTERN}*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|{extra_regex})){WHITESPACE_PATTERN}*$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"


def parse_measure_sql(expr: str) -> str:
    """Return SQL that parses a string as a double, allowing infinity."""
    return parse_number_sql(expr, "inf|infinity")


def parse_year_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as an integer, truncating any fractional part."""
    return rf"TRY_CAST(regexp_extract({expr}, '^{WHITESPACE_PATTERN}*([+-]?\d+)(\.\d*)?{WHITESPACE_PATTERN}*$', 1) AS INTEGER)"


def snap_to_zero_sql(expr: str) -> str:
    """Return SQL that replaces near-zero values with zero to suppress floating-point error."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def to_utc_sql(expr: str) -> str:
    """Return SQL that converts a timestamp to UTC."""
    return f"make_timestamp(epoch_us({expr}))"


def deduplicate_sql(
    source: str, order_by: str = "area DESC, production DESC, yield DESC"
) -> str:
    """Return a query that deduplicates `source` by normalised key, keeping the first row according to `order_by`."""
    return f"""
    SELECT * FROM (SELECT * REPLACE ({STATE_KEY} AS state) FROM {source})
    QUALIFY row_number() OVER (PARTITION BY state, district, year, crop ORDER BY {order_by}) = 1"""


def json_objects_cte(log_table: str) -> str:
    """Return the `objects` CTE: log messages with `doc` set to the payload if it is a JSON object, otherwise null."""
    return f"""
objects AS (
    SELECT log_offset, {to_utc_sql("sent_at")} AS sent_at, payload,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM {log_table})
)"""


def scored(
    source: str, model: str = "'enriched'", features: tuple[str, ...] = MODEL_FEATURES
) -> str:
    """Return the `scored` CTE, which joins `source` to a model and adds `inputs`, `terms` and `prediction`."""
    return f"""
scored AS (
    SELECT *, CASE WHEN list_bool_and([isfinite(x) FOR x IN inputs]) THEN intercept + list_sum(terms) END AS prediction
    FROM (
        SELECT *, [CASE WHEN stds[i] = 0 THEN 0 ELSE coefficients[i] * (inputs[i] - means[i]) / stds[i] END
                   FOR i IN generate_series(1, len(inputs))] AS terms
        FROM (
            SELECT *, [[{", ".join(features)}][list_position({list(features)}, f)] FOR f IN feature_names] AS inputs
            FROM (
                SELECT *, list_position(crop_labels, crop) IS NOT NULL AS seen_crop,
                       coalesce(list_position(crop_labels, crop) - 1, len(crop_labels)) AS crop_index
                FROM {source} JOIN yield_models ON model_name = {model}
            )
        )
    )
)"""


MESSAGE_FIELDS_CTE = f"""{json_objects_cte("crop_messages")},
fields AS (
    SELECT log_offset AS record_id, name, arg_max_null(cell, place) AS cell
    FROM (
        SELECT log_offset, unnest(json_keys(doc)) AS name, unnest(doc ->> '$.*') AS cell,
               generate_subscripts(json_keys(doc), 1) AS place
        FROM objects
    )
    GROUP BY ALL
)"""

CSV_FIELDS_CTE = """
cells AS (
    SELECT file_id, line_no, place,
           CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell
    FROM (
        SELECT file_id, line_no, unnest(parts) AS raw, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
            FROM crop_csv_lines WHERE line_text <> ''
        )
    )
),
fields AS (
    SELECT {'file_id': file_id, 'line_no': line_no} AS record_id, name, cell
    FROM (SELECT file_id, cell AS name, max(place) AS place FROM cells WHERE line_no = 0 GROUP BY ALL)
    JOIN cells USING (file_id, place)
    WHERE line_no <> 0
)"""

LONG_ROWS_CTE = f"""
candidates AS (
    SELECT a.record_id, s.cell AS state, d.cell AS district, a.crop,
           t.cell AS year_text, a.cell AS area_text, p.cell AS production_text, y.cell AS yield_text,
           {parse_year_sql("t.cell")} AS year, {parse_measure_sql("a.cell")} AS area,
           {parse_measure_sql("p.cell")} AS production, {parse_measure_sql("y.cell")} AS yield
    FROM (
        SELECT *, split_part(name, ' AREA', 1) AS crop FROM fields
        WHERE contains(name, 'AREA') AND contains(name, '1000 ha')
    ) a
    LEFT JOIN fields s ON s.record_id = a.record_id AND s.name = 'State Name'
    LEFT JOIN fields d ON d.record_id = a.record_id AND d.name = 'Dist Name'
    LEFT JOIN fields t ON t.record_id = a.record_id AND t.name = 'Year'
    LEFT JOIN fields p ON p.record_id = a.record_id AND p.name = a.crop || ' PRODUCTION (1000 tons)'
    LEFT JOIN fields y ON y.record_id = a.record_id AND y.name = a.crop || ' YIELD (Kg per ha)'
),
long_rows AS (
    SELECT * FROM (SELECT record_id, state, district, year, crop, area, production, yield FROM candidates)
    WHERE COLUMNS(*) IS NOT NULL
)"""

RAINFALL_CTE = f"""
rainfall AS (
    SELECT *, nullif(jun_mm + jul_mm + aug_mm + sep_mm, 'NaN'::DOUBLE) AS kharif_rainfall
    FROM (
        SELECT lower(trim(state_name, ' ')) AS state, {parse_year_sql("year_text")} AS year,
               {parse_number_sql("jun_mm")} AS jun_mm, {parse_number_sql("jul_mm")} AS jul_mm,
               {parse_number_sql("aug_mm")} AS aug_mm, {parse_number_sql("sep_mm")} AS sep_mm,
               {parse_number_sql("annual_mm")} AS annual_rainfall
        FROM rainfall_monthly
    )
)"""

MONSOONS_CTE = f"""{RAINFALL_CTE},
monsoons AS (
    SELECT state, year, max(kharif_rainfall) AS kharif FROM rainfall
    WHERE isfinite(kharif_rainfall) AND least(jun_mm, jul_mm, aug_mm, sep_mm) >= 0 AND year IS NOT NULL
    GROUP BY ALL
)"""

HARVESTS_CTE = f"""
grown AS (
    SELECT * FROM crop_records
    WHERE least(area, production, yield) > 0 AND isfinite(greatest(area, production, yield))
),
harvests AS ({deduplicate_sql("grown")})"""

LABELLED_CTE = f"""
labelled AS (
    SELECT * FROM crop_features
    WHERE yield > 0 AND isfinite(yield) AND {" AND ".join(f"isfinite({name})" for name in _READING_MEASURES)}
)"""

ENCODED_CTE = f"""{LABELLED_CTE},
codes AS (
    SELECT crop, CAST(row_number() OVER (ORDER BY count(*) DESC, crop) - 1 AS DOUBLE) AS crop_index
    FROM labelled GROUP BY crop
),
coded AS (SELECT * FROM labelled JOIN codes USING (crop))"""

_DECODED_MEASURES = ", ".join(
    f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND isfinite(TRY_CAST(doc ->> '{name}' AS DOUBLE)) THEN CAST(doc ->> '{name}' AS DOUBLE) END AS {name}"""
    for name in _READING_MEASURES
)

READINGS_CTE = f"""{json_objects_cte("reading_messages")},
decoded AS (
    SELECT *, CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN year + {" + ".join(_READING_MEASURES)} IS NULL THEN 'incomplete'
                   ELSE 'valid' END AS status
    FROM (
        SELECT *, doc ->> 'crop' AS crop, {_DECODED_MEASURES},
               CASE WHEN json_type(doc, 'year') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> 'year' AS INTEGER) END AS year
        FROM objects
    )
),
readings AS (SELECT * FROM decoded WHERE status = 'valid')"""
