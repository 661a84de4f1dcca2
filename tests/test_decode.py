"""Decoding rules for topic messages and feed snapshots, on small made-up rows."""

import hashlib
import json
import math

from pyspark.sql import functions as F

from flightlake.operators import decode
from flightlake.plans.publish import decoded_vectors
from flightlake.schemas import FLIGHT_SCHEMA, MESSAGE_SCHEMA, SNAPSHOT_SCHEMA, STATE_COLUMNS


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode(), "aviation_flights", 0, i,
             __import__("datetime").datetime(2025, 5, 1, 12, 0, 5, 250000), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Made-up records covering each decoding rule.
CASES = [
    '{"test": "connection"}',
    None,
    "",
    "not json",
    '{"icao24": "a", "velocity": ',
    '[{"icao24": "a"}]',
    '{"ICAO24": "a"}',
    '{"icao24": "a", "velocity": "fast", "last_contact": 5}',
    '{"icao24": 12, "velocity": 3, "last_contact": 1.5}',
    '{"icao24": "a", "sensors": [1, "x"], "on_ground": 1}',
    '{"icao24": "a", "velocity": NaN}',
    '{"icao24": "  ", "last_contact": 7}',
    '{"icao24": "abc123", "callsign": "X", "last_contact": 9, "note": "ignored"}',
]


def test_message_decoding_rules(spark):
    rows = decode.decode_messages(_messages(spark, CASES), keep=["offset"]).orderBy(
        "offset").collect()
    assert len(rows) == len(CASES)
    for i in range(7):
        assert all(rows[i][c] is None for c in STATE_COLUMNS), CASES[i]
    assert (rows[7].icao24, rows[7].velocity, rows[7].last_contact) == ("a", None, 5)
    assert (rows[8].icao24, rows[8].velocity, rows[8].last_contact) == ("12", 3.0, None)
    assert (rows[9].sensors, rows[9].on_ground) == (None, None)
    assert math.isnan(rows[10].velocity)
    assert rows[12].icao24 == "abc123" and rows[12].callsign == "X"


def test_quarantine_reasons(spark):
    got = {r.offset: r.reason for r in
           decode.message_quarantine(_messages(spark, CASES)).collect()}
    assert got == {0: "probe", 1: "empty", 2: "empty", 3: "not_object", 4: "not_object",
                   5: "not_object", 6: "probe", 7: "bad_type", 8: "bad_type", 9: "bad_type",
                   11: "no_icao24"}


def test_landing_stamps_and_event_id(spark):
    landed = decode.land_messages(_messages(spark, [CASES[12], None])).collect()
    assert [f.name for f in FLIGHT_SCHEMA.fields] == list(landed[0].asDict())
    r = landed[0]
    assert (r.ingestion_timestamp, r.ingestion_date, r.ingestion_hour) == (
        1746100805, "2025-05-01", "12")
    assert r.event_id == hashlib.sha256(b"abc123:9:1746100805").hexdigest()
    assert landed[1].event_id == hashlib.sha256(b"::1746100805").hexdigest()


def test_encode_then_decode_round_trip(spark):
    msgs = _messages(spark, [CASES[8], CASES[10], CASES[12]])
    decoded = decode.decode_messages(msgs, keep=["offset"])
    encoded = decoded.select("offset", decode.encode_message().alias("message"))
    for r in encoded.collect():
        assert set(json.loads(r.message.replace("NaN", "null"))) == set(STATE_COLUMNS)
    again = decode.decode_messages(encoded.select(
        "offset", F.col("message").cast("binary").alias("value")), keep=["offset"])
    assert sorted(map(repr, again.collect())) == sorted(map(repr, decoded.collect()))


def _snapshots(spark, bodies, status=200):
    import datetime as dt
    rows = [(i, dt.datetime(2025, 5, 1, 0, i), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


FULL = ["abc123", "\tAB1\n", "Spain", 100, 101, 1.5, 2.5, 1000.0, False, 200.5, 90.0, -3.0,
        [1, 2], 1010.0, "0421", False, 0]


def test_snapshot_vectors(spark):
    # Made-up feed documents: missing, null and empty states, null and empty
    # vectors, a short vector, an 18-item vector, blank callsigns.
    docs = [
        json.dumps({"time": 1}),
        json.dumps({"time": 1, "states": None}),
        json.dumps({"time": 1, "states": []}),
        json.dumps({"time": 1, "states": [None, [], FULL, FULL[:5], FULL + ["extra"],
                                          ["x"] + ["   "] + FULL[2:], ["y", ""] + FULL[2:],
                                          ["z", None] + FULL[2:]]}),
    ]
    snaps = _snapshots(spark, docs).unionByName(_snapshots(spark, docs[3:]).withColumn(
        "snapshot_id", F.lit(3).cast("bigint")))
    accepted, short = decoded_vectors(snaps)
    rows = {r.vector_index: r for r in accepted.collect()}
    assert sorted(rows) == [2, 4, 5, 6, 7]
    r = rows[2]
    assert (r.icao24, r.callsign, r.time_position, r.on_ground, r.sensors, r.squawk) == (
        "abc123", "AB1", 100, False, [1, 2], "0421")
    assert rows[4].callsign == "AB1"
    assert rows[5].callsign == "" and rows[6].callsign is None and rows[7].callsign is None
    assert [(s.snapshot_id, s.vector_index) for s in short.collect()] == [(3, 3)]
    back = json.loads(r.message)
    assert back["callsign"] == "AB1" and back["sensors"] == [1, 2] and len(back) == 17


def test_snapshot_item_types(spark):
    # Made-up vector whose items have the wrong JSON type for their column.
    wrong = ["abc", 5, "Spain", "100", 1.5, "1.0", 2, None, 1, "fast", 3, 4, [1, "x"], 7,
             421, "true", 1.5]
    accepted, _ = decoded_vectors(_snapshots(spark, [json.dumps({"states": [wrong]})]))
    r = accepted.collect()[0]
    assert r.callsign == "5" and r.squawk == "421"
    assert r.time_position is None and r.last_contact is None and r.position_source is None
    assert r.longitude is None and r.latitude == 2.0 and r.velocity is None
    assert r.on_ground is None and r.spi is None and r.sensors is None
    assert r.true_track == 3.0 and r.geo_altitude == 7.0


def test_failed_polls_give_nothing(spark):
    accepted, short = decoded_vectors(
        _snapshots(spark, [json.dumps({"states": [FULL]}), "Too Many Requests"], status=429))
    assert accepted.count() == 0 and short.count() == 0


def test_multiline_snapshot_documents(spark, tmp_out):
    from flightlake.sources.tables import read_snapshot_documents
    for i in range(2):
        with open(f"{tmp_out}/doc{i}.json", "w") as f:
            json.dump({"time": i, "states": [FULL, FULL[:3]]}, f, indent=2)
    accepted, short = decoded_vectors(read_snapshot_documents(spark, tmp_out))
    assert accepted.count() == 2 and short.count() == 2
    assert {r.callsign for r in accepted.collect()} == {"AB1"}


def test_snapshot_publish_keys_match_duckdb(spark):
    from flightlake.plans import queries as q
    from oracle import data_dir, duck
    root = data_dir("odd")
    got = {(r.snapshot_id, r.vector_index, r.icao24, r.last_contact)
           for r in q.snapshot_publish(spark, root).collect()}
    sql = """
    WITH p AS (SELECT * FROM snapshots WHERE http_status = 200
               QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1),
    v AS (SELECT snapshot_id, unnest(range(CAST(json_array_length(body, '$.states') AS BIGINT)))
                 AS i, body
          FROM p WHERE json_valid(body) AND json_type(body, '$.states') = 'ARRAY')
    SELECT snapshot_id, i,
           json_extract_string(body, '$.states[' || i || '][0]'),
           CASE WHEN json_type(body, '$.states[' || i || '][4]') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(body, '$.states[' || i || '][4]') AS BIGINT) END
    FROM v WHERE json_type(body, '$.states[' || i || ']') = 'ARRAY'
      AND json_array_length(body, '$.states[' || i || ']') >= 17
    """
    want = {tuple(r) for r in duck(root).execute(sql).fetchall()}
    assert len(want) > 100 and got == want


def test_message_decoding_matches_duckdb_where_it_parses(spark):
    from flightlake.sources.tables import read_messages
    from oracle import canon, data_dir, duck
    root = data_dir("odd")
    got = {(r.partition, r.offset): canon((r.icao24, r.last_contact, r.velocity, r.on_ground))
           for r in decode.decode_messages(read_messages(spark, root),
                                           keep=["partition", "offset"]).collect()}
    sql = """
    WITH m AS (SELECT "partition", "offset", decode(value) AS v FROM messages
               WHERE value IS NOT NULL AND octet_length(value) > 0),
    o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT')
    SELECT "partition", "offset",
           CASE WHEN json_type(v, '$.icao24') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(v, '$.icao24') END,
           CASE WHEN json_type(v, '$.last_contact') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(v, '$.last_contact') AS BIGINT) END,
           CASE WHEN json_type(v, '$.velocity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(v, '$.velocity') AS DOUBLE) END,
           CASE WHEN json_type(v, '$.on_ground') = 'BOOLEAN'
                THEN CAST(json_extract(v, '$.on_ground') AS BOOLEAN) END
    FROM o
    """
    want = {(r[0], r[1]): canon(tuple(r[2:])) for r in duck(root).execute(sql).fetchall()}
    assert len(want) > 1000
    diff = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diff, list(diff.items())[:5]
