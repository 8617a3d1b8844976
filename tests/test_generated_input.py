"""Text and time functions against plain Python on generated input, valid and not."""

import datetime
import random
import re

from tableshape import functions as T

HONOLULU = datetime.timezone(datetime.timedelta(hours=-10))
SHAPE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})")


def expected_epoch(date_text, time_text):
    text = " ".join(p for p in (date_text, time_text) if p is not None)
    m = SHAPE.fullmatch(text)
    if not m:
        return None
    mo, d, y, h, mi, s = m.groups()
    year = 2000 + int(y) if len(y) == 2 else int(y)
    try:
        return int(datetime.datetime(year, int(mo), int(d), int(h), int(mi), int(s),
                                     tzinfo=HONOLULU).timestamp())
    except ValueError:
        return None


def generated_rows(n=3000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        mo, d = rnd.randint(0, 13), rnd.randint(0, 32)
        y = rnd.choice([f"{rnd.randint(0, 99):02d}", str(rnd.randint(1990, 2030)), "7"])
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        date_text = rnd.choice([f"{mo}/{d}/{y}", f"{mo:02d}/{d:02d}/{y}", None,
                                f"{y}-{mo:02d}-{d:02d}"])
        time_text = rnd.choice([f"{h}:{mi:02d}:{s:02d}", f"{h:02d}:{mi:02d}:{s:02d}", None, "",
                                f"{h}:{mi}:{s}"])
        rows.append((date_text, time_text))
    return rows


def test_local_to_epoch_matches_python(spark):
    rows = generated_rows()
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(T.local_to_epoch("d", "t")).collect()]
    expected = [expected_epoch(d, t) for d, t in rows]
    assert sum(e is not None for e in expected) > 200
    mismatches = [(r, g, e) for r, g, e in zip(rows, got, expected) if g != e]
    assert not mismatches, mismatches[:5]


WS = " \t\n\r\f\x0b"


def test_slug_and_station_key_match_python(spark):
    rnd = random.Random(5)
    alphabet = list(WS) + [" ", "A", "b", "Ā", "ʻ", ",", "#", "-"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [tuple(r) for r in df.select(T.slugify("s"), T.station_key("s")).collect()]
    expected = [(re.sub(f"[{WS}]+", "-", t.lower()),
                 re.sub(f"[{WS}]+", " ", t.lower().strip(WS))) for t in texts]
    mismatches = [(t, g, e) for t, g, e in zip(texts, got, expected) if g != e]
    assert not mismatches, mismatches[:5]


def test_strict_date_matches_python(spark):
    rnd = random.Random(3)
    texts = []
    for _ in range(2000):
        y, m, d = rnd.randint(1899, 2101), rnd.randint(0, 13), rnd.randint(0, 32)
        texts.append(rnd.choice([f"{y}-{m:02d}-{d:02d}", f"{y}-{m}-{d}", f"{y}{m:02d}{d:02d}",
                                 f" {y}-{m:02d}-{d:02d}", f"{y}-{m:02d}-{d:02d}T00:00", None]))

    def expected(t):
        if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return None
        try:
            return datetime.date.fromisoformat(t)
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(T.strict_date("s")).collect()]
    mismatches = [(t, g, expected(t)) for t, g in zip(texts, got) if g != expected(t)]
    assert not mismatches, mismatches[:5]
