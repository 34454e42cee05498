from gravida.operators.json_members import with_json_members

# Synthetic intake records, many deliberately malformed, mapped to the expected (name, city).
CASES = {
    '{"name": "Ann", "address": {"city": "Oslo"}}': ('"Ann"', "Oslo"),
    ' {\n"address" : {"city" : ""} , "name" : ""}\t': ('""', ""),
    r'{"name": "Ö\/\"\n", "address": {"city": "Ö\/\"\n"}}': (r'"Ö/\"\n"', 'Ö/"\n'),
    r'{"name": "💊", "address": {"city": "💊"}}': ('"💊"', "💊"),
    '{"name": null, "address": {"city": null}}': ("null", None),
    '{"name": "null", "address": {"city": "null"}}': ('"null"', "null"),
    '{"name": "12", "address": {"city": "{12 💊"}}': ('"12"', "{12 💊"),
    '{"name": 1.0, "address": {"city": -12}}': ("1.0", "-12"),
    '{"name": 12345678901234567890.123456789}': (
        "12345678901234567890.123456789",
        None,
    ),
    '{"name": 1e400, "address": {"city": -0.10E-2}}': ("1e400", "-0.10E-2"),
    '{"name": {"first": "𠮷田", "2": [1.50, "3 #4;"]}}': (
        '{"first":"𠮷田","2":[1.50,"3 #4;"]}',
        None,
    ),
    r'{"name": ["𠮷", "\\uD842\\uDFB7 \" 5"]}': (r'["𠮷","\\uD842\\uDFB7 \" 5"]', None),
    '{"notes": ["' + '\\n", "' * 50_000 + '"], "name": 7}': ("7", None),
    '{"name": true, "address": {"city": false}}': ("true", "false"),
    '{"name": {"z": 1, "a": [ ]}, "address": {"city": [1, "b"]}}': (
        '{"z":1,"a":[]}',
        '[1,"b"]',
    ),
    '{"Name": "Ann", "kin": {"name": "Bo", "address": {"city": "Oslo"}}}': (None, None),
    '{"name": "Ann", "address": "Oslo"}': ('"Ann"', None),
    '{"name": "Ann", "address": [{"city": "Oslo"}]}': ('"Ann"', None),
    '[{"name": "Ann"}]': (None, None),
    '{"name": "Ann", "address": {"city": "Oslo"}': (None, None),
    '{"name": "Ann"} and more': (None, None),
    '{"name": "Ann"}, 1]': (None, None),
    '{"name": "Ann"}{"name": "Bo"}': (None, None),
    '{"name": "Ann",}': (None, None),
    '{"name": "Ann", "age": NaN}': (None, None),
    '{"name": "line\nbreak"}': (None, None),
    "{'name': 'Ann'}": (None, None),
    '{"notes": "' + "x" * 100_000 + '", "name": "Ann"}': ('"Ann"', None),
    "": (None, None),
    None: (None, None),
}


def test_extracts_members_from_valid_and_malformed_json(spark):
    df = spark.createDataFrame(zip(CASES), "info string")
    result_df = with_json_members(
        df, "info", as_json={"name": "name"}, as_text={"city": "address.city"}
    )
    assert {info: (name, city) for info, name, city in result_df.collect()} == CASES
