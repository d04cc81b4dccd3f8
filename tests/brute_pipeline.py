"""Plain-pandas statement of the full clean stage, the label and the curated merge."""

import re

import pandas as pd

from tests import brute_text as ref

PAYLOAD = [
    "product_id", "product_name", "category", "discounted_price", "actual_price", "discount_percentage",
    "rating", "rating_count", "about_product", "user_id", "user_name", "review_id", "review_title",
    "review_content", "img_link", "product_link", "source_market",
]
PACKED = ["user_id", "user_name", "review_id", "review_title", "review_content"]
NON_ASCII = re.compile(r"[^\x00-\x7F]+")


def _ok(row):
    d, u, n = row["discount_percentage"], row["user_id"], row["user_name"]
    return (
        d is not None and (d.endswith("%") or d.endswith("%\n"))
        and u is not None and not re.search("[a-z]", u) and len(u) >= 29
        and n is not None and not re.search("[0-9]", n)
    )


def _tokens(v):
    return [t.strip(" ") for t in re.split(",", v or "") if t.strip(" ")]


def clean_full(pdf: pd.DataFrame) -> list[dict]:
    rows = []
    for rec in pdf[PAYLOAD].to_dict("records"):
        rec = {k: (None if v is None or (isinstance(v, float) and pd.isna(v)) else NON_ASCII.sub("", v)) for k, v in rec.items()}
        if _ok(rec):
            rec["review_content"] = ref.clean_text_if_html(rec["review_content"])
            rec["review_title"] = ref.clean_text_if_html(rec["review_title"])
            rec["user_name"] = None if rec["user_name"] is None else rec["user_name"].strip(ref.WS).lower()
            rows.append(rec)
    keep = [c for c in PAYLOAD if c in ("rating", *PACKED) or all(r[c] is not None for r in rows)]
    out = set()
    for r in rows:
        text = r["review_content"]
        if text is None or text.strip(ref.WS) == "":
            continue
        words = re.findall(r"[^" + re.escape(ref.WS) + "]+", text)
        flag = len(words) < 5 or len(set(words)) == 1
        lists = {c: _tokens(r[c]) for c in PACKED}
        for i in range(max(len(v) for v in lists.values())):
            item = {c: (lists[c][i] if i < len(lists[c]) else None) for c in PACKED}
            full = tuple(r[c] for c in keep if c not in PACKED) + (flag,) + tuple(item[c] for c in PACKED)
            if all(v is not None for v in full):
                out.add(full)
    names = [c for c in keep if c not in PACKED] + ["suspicious_review"] + PACKED
    return [dict(zip(names, t)) for t in out]


def label(rating):
    try:
        v = float(rating)
    except (TypeError, ValueError):
        v = None
    if v is not None and (v != v or v >= 4):
        return "positive"
    if v is not None and v <= 2:
        return "negative"
    return "neutral"


def clean_basic(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        text = ref.clean_text(r["review_content"])
        if text is not None:
            tokens = text.split(" ")
            out.append({**r, "review_content": text, "suspicious_review": len(tokens) < 5 or len(set(tokens)) == 1})
    return out


def script_label(rating):
    number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?inf(inity)?", (rating or "").strip(ref.WS), re.I)
    v = float(number[0]) if number else 3
    return "positive" if v >= 4 else "negative" if v <= 2 else "neutral"
