-- Adds `fields`: for a payload that is a JSON object, each key's last value with its kind.
WITH objects AS MATERIALIZED (
    SELECT msg_offset, try(decode(payload)) AS body FROM input_rows
    WHERE try(json_type(decode(payload))) = 'OBJECT'
), entries AS (
    SELECT msg_offset, key, value ->> '$' AS written,
        CASE WHEN type = 'NULL' OR value::VARCHAR = 'NaN' THEN 'empty'
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type)
            WHEN regexp_full_match(value::VARCHAR, '-?\d+') THEN 'integer'
            ELSE 'fraction' END AS kind
    FROM objects, json_each(body)
    QUALIFY id = max(id) OVER (PARTITION BY msg_offset, key)
), records AS (
    SELECT msg_offset, map_from_entries(list((key, {
        'kind': kind,
        'text': if(kind <> 'empty', written, NULL),
        'flag': if(kind = 'boolean', written = 'true', NULL),
        'whole': if(kind = 'integer', try_cast(written AS BIGINT), NULL),
        'number': if(kind IN ('integer', 'fraction'), try_cast(written AS DOUBLE), NULL)
    }))) AS fields
    FROM entries GROUP BY msg_offset
)
SELECT m.*, make_timestamp(epoch_us(sent_at))::DATE AS sent_day, body IS NOT NULL AS well_formed, fields
FROM input_rows m LEFT JOIN objects USING (msg_offset) LEFT JOIN records USING (msg_offset)
