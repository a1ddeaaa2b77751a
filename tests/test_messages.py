"""Strict parsing of raw topic messages and the fetcher's admission rule."""

import datetime as dt

from jobpulse.plans.stream_jobs import _admissible_messages
from jobpulse.plans.table_jobs import message_points
from jobpulse.sources import messages as msg

ARRIVAL = dt.datetime(2025, 3, 10, 1, 0, 0)
# Made-up message bodies covering every malformed and edge shape of the topic.
VALUES = {
    0: '{"id": 1, "id_str": "1", "text": "#Job in TX", "lang": "en", '
       '"place": {"country_code": "US"}, "geo": {"coordinates": [30.5, -97.25]}, '
       '"user": {"screen_name": "a"}, "timestamp_ms": "1741568527272"}',
    1: '﻿{"id": 2, "text": "job", "lang": "en", "place": {"country_code": "US"}}',
    2: '{"id": 3, "text": "job", "lang": "en", "place": {"country_code": "US"}} trailing',
    3: '{"id": 4}{"id": 5}',
    4: '[]',
    5: 'null',
    6: '""',
    7: '',
    8: '{"id": 6, "text": "jo',
    9: 'plain text job',
    10: '{}',
    11: '{"delete": {"status": {"id": 7}}}',
    12: '{"id": "123", "text": 5, "lang": "en", "timestamp_ms": ""}',
    13: '{"id": true, "text": "caf\\u00e9 JOB", "lang": "en", "place": {"country_code": "US"}, '
        '"geo": {"coordinates": ["1", "2"]}, "timestamp_ms": "17415685272x"}',
    14: None,
    15: '  {"id": 8, "text": "a job", "lang": "en", "place": {"country_code": "us"}}  ',
    16: '{"text": "job!", "lang": "en", "place": {"country_code": "US"}, '
        '"geo": {"coordinates": [1.0]}, "timestamp_ms": "0"}',
    17: '{"id": 9},0]',
    18: '{"id": 9},0] junk',
    19: '{"id": 10, "id": 10, "text": "x"}',
    20: '{"id": 1.0}',
    21: '{"id": 1.5}',
}
CORRUPT = {1, 2, 3, 4, 5, 6, 7, 8, 9, 14, 17, 18}


def _messages(spark):
    rows = [(k, ARRIVAL, None, v) for k, v in VALUES.items()]
    return spark.createDataFrame(rows, msg.MESSAGE_SCHEMA)


def test_parse_flags_and_fields(spark):
    parsed = {r.msg_offset: r for r in msg.parse_messages(_messages(spark)).collect()}
    assert {k for k, r in parsed.items() if r.is_corrupt} == CORRUPT
    for k in CORRUPT:
        r = parsed[k]
        assert (r.id, r.text, r.event_time, r.lang) == (None, None, None, None)
    assert (parsed[19].id, parsed[20].id, parsed[21].id) == (10, 1, None)
    first = parsed[0]
    assert (first.id, first.post_id, first.author, first.country_code) == (1, "1", "a", "US")
    assert list(first.coordinates) == [30.5, -97.25]
    assert first.event_time == dt.datetime(2025, 3, 10, 1, 2, 7, 272000)
    assert parsed[12].id == 123 and parsed[12].text is None
    assert parsed[12].event_time == ARRIVAL
    assert parsed[13].id is None and parsed[13].text == "café JOB"
    assert parsed[13].coordinates is None and parsed[13].event_time == ARRIVAL
    assert parsed[16].event_time == ARRIVAL
    assert parsed[11].is_corrupt is False and parsed[11].id is None


def test_quarantine_and_admission(spark):
    messages = _messages(spark)
    quarantined = {r.msg_offset for r in msg.corrupt_messages(messages).collect()}
    assert quarantined == CORRUPT
    parsed = msg.parse_messages(messages, extra=("value",))
    admitted = {r.msg_offset: r.value for r in msg.admissible(parsed).collect()}
    assert set(admitted) == {0, 13, 16}
    assert admitted[0] == VALUES[0]


def test_points_need_id_and_two_numbers(spark):
    parsed = msg.parse_messages(_messages(spark))
    points = {r.msg_offset: r for r in message_points(msg.admissible(parsed)).collect()}
    assert set(points) == {0}
    assert (points[0].post_id, points[0].lat, points[0].lng) == ("1", 30.5, -97.25)


def test_each_value_is_parsed_once(spark):
    parsed = msg.parse_messages(_messages(spark), extra=("value",))
    for result in (parsed, msg.admissible(parsed), msg.corrupt_messages(_messages(spark))):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_fields_of_other_shapes_are_null(spark):
    # Made-up messages whose fields have another JSON type, letter case or place than a post's.
    values = ['{"id": 1, "user": [1], "place": "US", "geo": {"coordinates": null}, "delete": null}',
              '{"ID": 2, "Text": "job", "user.screen_name": "a", "geo": [30.5, -97.25], "delete": {"status": 3}}',
              '{"id": null, "user": {"screen_name": 4}, "delete": {"status": {"id": "5"}}}']
    rows = [(k, ARRIVAL, None, v) for k, v in enumerate(values)]
    parsed = msg.parse_messages(spark.createDataFrame(rows, msg.MESSAGE_SCHEMA)).orderBy("msg_offset").collect()
    assert [(r.id, r.has_id, r.is_delete, r.withdrawn_id) for r in parsed] == [
        (1, True, True, None), (None, False, True, None), (None, False, True, 5)]
    assert {(r.is_corrupt, r.author, r.text, r.country_code, r.coordinates) for r in parsed} == {
        (False, None, None, None, None)}


def test_relay_holds_only_what_it_publishes(spark):
    messages = _messages(spark)
    held = _admissible_messages(messages)
    assert held.columns == ["msg_offset", "value", "has_id", "post_id", "coordinates"]
    whole = msg.admissible(msg.parse_messages(messages, extra=("value",)))
    assert held.collect() == whole.select(held.columns).collect()
    assert message_points(held).collect() == message_points(whole).collect() != []
