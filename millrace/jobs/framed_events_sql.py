"""DuckDB SQL queries for the expected results of ``framed_events`` that need no Avro decoding."""

from millrace.jobs.shared_sql import as_json_object, json_number

COMPATIBILITY_AUDIT = """
WITH fields AS (
    SELECT schema_id, field ->> 'name' AS name, json_exists(field, '$.default') AS has_default
    FROM (SELECT schema_id, unnest(json_extract(definition, '$.fields[*]')) AS field
          FROM schema_versions)
),
versions AS (
    SELECT subject, version_no,
           ARRAY(SELECT name FROM fields f WHERE f.schema_id = v.schema_id) AS names,
           ARRAY(SELECT name FROM fields f WHERE f.schema_id = v.schema_id AND NOT has_default)
               AS required,
           (SELECT count(*) FROM framed_topic
            WHERE left(hex(payload), 10) = lpad(hex(v.schema_id), 10, '0')) AS stored_records
    FROM schema_versions v
),
changes AS (
    SELECT subject, s.version_no AS stored_version, c.version_no AS candidate_version,
           unnest(['NONE', 'BACKWARD', 'FORWARD', 'FULL']) AS mode, s.stored_records,
           [name FOR name IN c.required IF NOT list_contains(s.names, name)] AS not_written,
           [name FOR name IN s.required IF NOT list_contains(c.names, name)] AS not_kept
    FROM versions s JOIN versions c USING (subject)
    WHERE s.version_no <> c.version_no
),
checked AS (
    SELECT *, CASE mode WHEN 'BACKWARD' THEN not_written WHEN 'FORWARD' THEN not_kept
                        WHEN 'FULL' THEN not_written || not_kept ELSE [] END AS blocking
    FROM changes
)
SELECT subject, stored_version, candidate_version, mode, len(blocking) = 0 AS compatible,
       coalesce(array_to_string(list_sort(list_distinct(blocking)), ','), '') AS blocking_fields,
       stored_records, CASE WHEN compatible THEN 0 ELSE stored_records END AS affected_records
FROM checked
"""

CHECKED_JSON_FRAMES = f"""
WITH checked AS (
    SELECT partition_no, msg_offset, printf('%010X', schema_id) || hex(payload) AS frame_hex,
           {as_json_object("payload")} AS body,
           CASE WHEN payload IS NULL THEN 'tombstone'
                WHEN body IS NULL THEN 'bad_body'
                WHEN json_type(body, ['$.id', '$.user_id', '$.event_type', '$.event_time'])
                         = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']
                     AND coalesce(json_type(body, '$.value'), 'NULL')
                         IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                     AND coalesce(json_type(body, '$.email'), 'NULL') IN ('NULL', 'VARCHAR')
                THEN 'ok'
                ELSE 'bad_field'
           END AS status,
           CASE WHEN status = 'ok' THEN body END AS record
    FROM event_topic, schema_versions
    WHERE subject = 'activity-value' AND version_no = 2
)
SELECT partition_no, msg_offset, frame_hex, status, record ->> 'id' AS id,
       record ->> 'user_id' AS user_id, record ->> 'event_type' AS event_type,
       record ->> 'event_time' AS event_time, {json_number("record", "value")} AS value,
       record ->> 'email' AS email
FROM checked
"""
