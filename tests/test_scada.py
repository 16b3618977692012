from gridwatch import schemas
from gridwatch.operators import scada as SC
from helpers import ts

# Tag rules made up for the test, one per rule shape.
RULES = [(1, "North.Site.", "North."), (2, "North.Assets.", "North.Assets."),
         (3, "West Ridge.Turbines.", "West Ridge.Turbines."), (4, "East_UA.UA.", "East_UA.UA."),
         (5, "South.", "South.")]


def _items(spark, tags, topic="gateway/north/solar", t="1572355810500"):
    rows = [("m1", i, topic, ts("2019-10-29 13:30:12"), t, ta, "192", "612.5") for i, ta in enumerate(tags)]
    return spark.createDataFrame(rows, "message_id string, item_index int, mqtt_topic string, publish_time timestamp, "
                                       "t string, ta string, q string, v string")


def test_tag_rules(spark):
    rules = spark.createDataFrame(RULES, schemas.TAG_RULES)
    tags = ["North.Site.Grid.Power", "North.Assets.INV01.DC.Voltage", "West Ridge.Turbines.T07.WindSpeed",
            "East_UA.UA.T01.Rpm", "South.M1", "South.M1.South.Temp", "South.M1.Temp..", "South.", "Other.M1.Temp",
            " North.Site.X"]
    got = {r.ta: (r.asset, r.tag_name, r.resolved) for r in SC.resolve_tags(_items(spark, tags), rules).collect()}
    assert got["North.Site.Grid.Power"] == ("Site", "Grid.Power", True)
    assert got["North.Assets.INV01.DC.Voltage"] == ("INV01", "DC.Voltage", True)
    assert got["West Ridge.Turbines.T07.WindSpeed"] == ("T07", "WindSpeed", True)
    assert got["East_UA.UA.T01.Rpm"] == ("T01", "Rpm", True)
    assert got["South.M1"] == ("M1", "", True)
    assert got["South.M1.South.Temp"] == ("M1", "Temp", True)
    assert got["South.M1.Temp.."] == ("M1", "Temp", True)
    assert got["South."] == (None, None, False)
    assert got["Other.M1.Temp"] == (None, None, False)
    assert got[" North.Site.X"] == (None, None, False)


def test_large_rule_tables_resolve_the_same(spark, monkeypatch):
    rules = spark.createDataFrame(RULES + [(9, "North.", "North.")], schemas.TAG_RULES)
    tags = ["North.Site.Grid.Power", "North.Assets.INV01.DC.Voltage", "North.X1.Y", "South.", "Nope"]
    inline = sorted(map(tuple, SC.resolve_tags(_items(spark, tags), rules).collect()))
    monkeypatch.setattr(SC, "MAX_INLINE_RULES", 0)
    joined = sorted(map(tuple, SC.resolve_tags(_items(spark, tags), rules).collect()))
    assert inline == joined


def _batches(spark, rows):
    return spark.createDataFrame([(str(i), topic, payload, ts("2019-10-29 13:30:12")) for i, (topic, payload) in enumerate(rows)],
                                 schemas.SCADA_BATCHES)


def test_messages_items_and_rejects(spark):
    rules = spark.createDataFrame(RULES, schemas.TAG_RULES)
    good = '{"data": [{"t": "1572355810500", "ta": "North.Assets.INV01.DC.Voltage", "q": "192", "v": "612.5"}]}'
    mixed = ('{"data": [{"t": "12.0", "ta": "North.Assets.A.B", "q": "1", "v": "1"}, '
             '{"ta": "North.Assets.A.B", "q": "1", "v": "true"}, {"t": "5", "ta": "North.Assets.A.B", "extra": 1}]}')
    # Message-level cases made up for the test.
    decoded = SC.decode_batches(_batches(spark, [
        ("gateway/north/solar", good), ("gateway/north/solar", mixed), ("gateway/north", good), (None, good),
        ("gateway/x/wind", '{"data": [{"t": "1"'), ("gateway/x/wind", "{}"), ("gateway/x/wind", '{"data": []}'),
        ("gateway/x/wind", '{"data": "nope"}')]))
    normalized = SC.normalize_items(SC.explode_items(decoded), rules)
    kept = SC.kept_readings(normalized).collect()
    reasons = sorted((r.message_id, r.item_index, r.reason) for r in
                     SC.message_rejects(decoded).unionByName(SC.item_rejects(normalized)).collect())
    assert reasons == [("1", 0, "bad_time"), ("1", 1, "bad_time"), ("2", 0, "topic_segments"),
                       ("3", None, "no_topic"), ("4", None, "malformed"), ("5", None, "no_data"),
                       ("6", None, "no_data"), ("7", None, "no_data")]
    one_pass = sorted((r.message_id, r.item_index, r.reason) for r in SC.all_rejects(decoded, rules).collect())
    assert one_pass == reasons
    first = [r for r in kept if r.message_id == "0"][0]
    assert (first.site_id, first.dest_table, first.asset, first.tag_name, first.rec_date_time, first.created_at) == \
        ("north", "solar", "INV01", "DC.Voltage", 1572355810500, 1572355812)
    third = [r for r in kept if r.message_id == "1"][0]
    assert (third.tag_value, third.quality) == ("", "")
    solar = SC.solar_rows(SC.kept_readings(normalized)).collect()
    assert [r.created_at for r in solar if r.tag_name == "DC.Voltage"] == [1572355810]
    values = {r.tag_value: r.value for r in SC.with_numeric_value(SC.kept_readings(normalized)).collect()}
    assert values == {"612.5": 612.5, "": -9999.0}


def test_an_odd_element_does_not_drop_its_message(spark):
    # Payloads made up for the test.
    decoded = SC.decode_batches(_batches(spark, [
        ("gateway/north/solar", '{"data": [{"t": 5, "ta": "A.B", "q": 192, "v": NaN}, 7, null]}'),
        ("gateway/north/solar", '{"data": [{"t": 5, "ta": "A.B", "q": 192, "v": -Infinity}]}'),
        ("gateway/north/solar", '{"data": [{"t": 5}]} trailing')]))
    got = sorted((r.message_id, r.item_index, r.t, r.ta, r.q, r.v) for r in SC.explode_items(decoded).collect())
    assert got == [("0", 0, "5", "A.B", "192", "NaN"), ("0", 1, "", "", "", ""), ("0", 2, "", "", "", ""),
                   ("1", 0, "5", "A.B", "192", "-Infinity")]
    assert [(r.message_id, r.reason) for r in SC.message_rejects(decoded).collect()] == [("2", "malformed")]


def test_redelivered_messages_count_once(spark):
    one = ("m1", "gateway/north/solar", '{"data": []}', ts("2019-10-29 13:30:12"))
    rows = [one, one, one, ("m2", *one[1:]), (None, *one[1:]), (None, *one[1:]), ("m1", "gateway/south/solar", *one[2:])]
    got = SC.drop_redeliveries(spark.createDataFrame(rows, schemas.SCADA_BATCHES)).collect()
    assert sorted((r.message_id or "", r.mqtt_topic) for r in got) == [
        ("", "gateway/north/solar"), ("m1", "gateway/north/solar"), ("m1", "gateway/south/solar"),
        ("m2", "gateway/north/solar")]


def test_empty_parts_at_a_topics_end_do_not_count(spark):
    topics = ["gateway/north/solar", "gateway/north/", "gateway/", "/solar", "north//", "a/b/c/"]
    got = {r.mqtt_topic: (r.site_id, r.dest_table) for r in SC.route_topics(_batches(spark, [(t, "") for t in topics])).collect()}
    assert got == {"gateway/north/solar": ("north", "solar"), "gateway/north/": ("north", None), "gateway/": ("", None),
                   "/solar": ("", "solar"), "north//": ("north", None), "a/b/c/": ("a", "b")}
