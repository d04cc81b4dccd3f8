"""Plain-Python statements of the text rules, used as brute-force references in tests."""

import html
import re

WS = "".join(
    chr(c)
    for c in list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
_HIDDEN = re.compile(r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", re.I | re.S)
_LINK = re.compile(r"<a(?:\s[^>]*)?>.*?</a\s*>", re.I | re.S)
_TAG = re.compile(r"<[a-zA-Z/!][^>]*>")


def html_to_text(s):
    if s is None:
        return None
    return html.unescape(_TAG.sub("", _HIDDEN.sub("", s)))


def clean_text(s):
    if s is None or s.strip() == "":
        return None
    return html_to_text(s).lower().strip()


def html_to_text_no_links(s):
    if s is None:
        return None
    parts = re.split(r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<a(?:\s[^>]*)?>.*?</a\s*>|<[a-zA-Z/!][^>]*>", s, flags=re.I | re.S)
    pieces = [p.strip() for p in parts]
    return html.unescape(" ".join(p for p in pieces if p)).lower()


def clean_text_if_html(s):
    if s is None:
        return None
    if re.search(r"<.*?>", s):
        return html_to_text_no_links(s)
    return s.strip().lower()
