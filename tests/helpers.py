import math


def same(a, b, tol=1e-9) -> bool:
    """Equality that treats NaN as equal to NaN and compares floats with a tolerance."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_rows_match(actual: dict, expected: dict, fields: list[str], what: str = "") -> None:
    assert set(actual) == set(expected), (
        f"{what}: keys differ; missing={list(set(expected) - set(actual))[:5]} extra={list(set(actual) - set(expected))[:5]}"
    )
    for k, exp in expected.items():
        act = actual[k]
        for f in fields:
            assert same(act[f], exp[f]), f"{what} {k} {f}: {act[f]!r} != {exp[f]!r}"
