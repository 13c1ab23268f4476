"""Validation and decodability agree with a plain JSON decoder on random
payloads (valid JSON, then mutated)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millwright.functions.jsontext import decodes_as_json
from tests import pymodels as P

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**40), 2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=8),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=8,
)


@st.composite
def payloads(draw) -> bytes:
    """Random texts made up for the test: JSON values with random white space,
    then one of several corruptions."""
    value = draw(values)
    text = json.dumps(value, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 1])))
    pad = draw(st.sampled_from(["", " ", "\n", "\t ", "\r\n"]))
    text = pad + text + draw(st.sampled_from(["", " ", "\n"]))
    mutation = draw(st.sampled_from(["none", "none", "truncate", "junk", "second", "nan", "quote", "bom", "bytes", "dupkey"]))
    if mutation == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif mutation == "junk":
        text += draw(st.sampled_from([" x", "}", "]", ",1", "{}"]))
    elif mutation == "second":
        text += text
    elif mutation == "nan":
        text = text.replace("null", "NaN", 1) if "null" in text else '{"a": NaN}'
    elif mutation == "quote":
        text = text.replace('"', "'")
    elif mutation == "bom":
        text = "\ufeff" + text
    elif mutation == "dupkey":
        text = '{"k": 1, "k": ' + text.strip() + "}" if text.strip() else '{"k":1,"k":2}'
    raw = text.encode("utf-8")
    if mutation == "bytes":
        cut = draw(st.integers(0, len(raw)))
        raw = raw[:cut] + b"\xff" + raw[cut:]
    return raw


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=40, max_size=80))
def test_decodable_matches_decoder(spark, batch):
    df = spark.createDataFrame([(p,) for p in batch], "value binary")
    got = [r.ok for r in df.select(decodes_as_json(df.value).alias("ok")).collect()]
    assert got == [P.decodable(p) for p in batch], [
        (p, g) for p, g in zip(batch, got) if g != P.decodable(p)
    ][:5]
