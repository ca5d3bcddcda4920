"""A brute-force, single-process model of the tab archive for tests.

It follows the archive's rules row by row with ``json.loads`` and Python
dicts, independently of the Spark jobs, so the two can be compared on small
tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

LANDING_RE = re.compile(r"^/landing/tabs/tabs[^/]*\.json$")
JAVA_SPACE = " \t\n\x0b\f\r"


def sha(s: str) -> str:
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def byte_key(s: str) -> bytes:
    return s.encode("utf-8")


def group_hash(urls: list[str]) -> str:
    return sha("".join(sorted([u for u in urls if u is not None], key=byte_key)))


def utc_naive(ts) -> dt.datetime:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def parse_iso(value):
    if not isinstance(value, str):
        return None
    s = value.strip()
    try:
        parsed = dt.datetime.fromisoformat(s.replace("Z", "+00:00").replace("z", "+00:00"))
    except ValueError:
        return None
    return utc_naive(parsed)


def scan(rows: list[dict]) -> list[dict]:
    """Eligible files once each, with seq."""
    seen = {}
    for r in rows:
        if LANDING_RE.match(r["path"]):
            seen[r["file_id"]] = r
    ordered = sorted(seen.values(), key=lambda r: (utc_naive(r["modified_at"]), byte_key(r["path"]), r["file_id"]))
    out = []
    for i, r in enumerate(ordered, 1):
        out.append({**r, "seq": i, "file_name": r["path"].rsplit("/", 1)[-1],
                    "ingest_ts": utc_naive(r["modified_at"])})
    return out


def _is_str(d, key):
    return isinstance(d, dict) and isinstance(d.get(key), str)


def parse(f: dict) -> dict:
    """Shape, reason and tab list of one file, by the archive's rules."""
    content = f["content"]
    stripped_left = content.lstrip(JAVA_SPACE)
    out = {"shape": None, "reason": None, "tabs": None, "groups": None, "saved_at": None, "env_tabs": None}
    if not stripped_left[:1] in ("{", "["):
        text = content.strip(JAVA_SPACE)
        lines = [ln for ln in re.split(r"\r\n|\r|\n", text) if ln.strip(JAVA_SPACE) != ""]
        out["shape"] = "url_lines"
        out["tabs"] = [dict(title=u, url=u, favicon_url=None, group_name=None) for u in lines]
        return out
    try:
        v = json.loads(content)
    except ValueError:
        out["reason"] = "invalid_json"
        return out
    if isinstance(v, dict):
        tabs = v.get("tabs")
        if not isinstance(tabs, list):
            out["reason"] = "no_tabs"
            return out
        groups = v.get("groups")
        groups = groups if isinstance(groups, list) else []
        out["shape"] = "envelope"
        out["saved_at"] = parse_iso(v.get("timestamp"))
        out["groups"] = [dict(name=g.get("name") if isinstance(g, dict) else None,
                              tags=(g.get("tags") if isinstance(g, dict) and isinstance(g.get("tags"), list) else []))
                         for g in groups]
        out["tabs"] = [dict(title=t.get("title"), url=t.get("url"), favicon_url=t.get("favIconUrl"),
                            group_name=t.get("group")) if isinstance(t, dict) else
                       dict(title=None, url=None, favicon_url=None, group_name=None) for t in tabs]
        bad_tab = any(not (_is_str(t, "title") and _is_str(t, "url")) for t in tabs)
        bad_group = any(not _is_str(g, "name") for g in groups)
        if bad_tab or bad_group:
            out["reason"] = "missing_field"
        return out
    if isinstance(v, list):
        if all(isinstance(e, str) for e in v):
            out["shape"] = "url_array"
            out["tabs"] = [dict(title=u, url=u, favicon_url=None, group_name=None) for u in v]
        elif v and all(isinstance(e, dict) for e in v):
            out["shape"] = "tab_array"
            out["tabs"] = [dict(title=t.get("title"), url=t.get("url"), favicon_url=t.get("favIconUrl"),
                                group_name=t.get("group")) for t in v]
            if any(not (_is_str(t, "title") and _is_str(t, "url")) for t in v):
                out["reason"] = "missing_field"
        else:
            out["reason"] = "missing_field"
        return out
    out["reason"] = "missing_field"
    return out


class Model:
    """Ingest every usable file in seq order, like the archive does."""

    def __init__(self, rows: list[dict]):
        self.files = scan(rows)
        self.parsed = {f["file_id"]: {**f, **parse(f)} for f in self.files}
        self.tab: dict[str, dict] = {}
        self.sightings: dict[str, int] = {}
        self.groups: dict[str, dict] = {}          # url_hash -> stored group
        self.links: dict[tuple, dict] = {}         # (group_id, tab_id) -> link
        self.duplicates: list[dict] = []
        self.declarations: list[dict] = []
        self.entries: list[dict] = []
        for f in sorted(self.parsed.values(), key=lambda p: p["seq"]):
            if f["shape"] is None or f["reason"] is not None:
                continue
            self._ingest(f)

    def _ingest(self, f):
        ts = f["ingest_ts"]
        stored_here = {}
        for gi, g in enumerate(f["groups"] or []):
            urls = [t["url"] for t in f["tabs"] if t["group_name"] == g["name"]]
            tags = [t for t in (g["tags"] or []) if t is not None]
            h = group_hash(urls)
            decl = dict(file_id=f["file_id"], seq=f["seq"], group_index=gi, name=g["name"],
                        tags=tags, urls=urls, url_hash=h)
            self.declarations.append(decl)
            if h in self.groups:
                kept = self.groups[h]
                self.duplicates.append(dict(file_id=f["file_id"], group_index=gi, name=g["name"], url_hash=h,
                                            kept_file_id=kept["file_id"], kept_name=kept["name"]))
                continue
            self.groups[h] = dict(id=h, name=g["name"], tags=tags, url_hash=h, saved_at=f["saved_at"],
                                  created_at=ts, updated_at=ts, file_id=f["file_id"])
            stored_here.setdefault(g["name"], h)
        for pos, t in enumerate(f["tabs"]):
            self.entries.append(dict(file_id=f["file_id"], seq=f["seq"], ingest_ts=ts, position=pos, **t))
            url = t["url"]
            tid = sha(url)
            prev = self.tab.get(url)
            self.tab[url] = dict(id=tid, title=t["title"], url=url, favicon_url=t["favicon_url"],
                                 created_at=prev["created_at"] if prev else ts, updated_at=ts)
            self.sightings[url] = self.sightings.get(url, 0) + 1
        # links: every stored group of this file, by exact name
        for name, h in stored_here.items():
            for pos, t in enumerate(f["tabs"]):
                if t["group_name"] == name:
                    key = (h, sha(t["url"]))
                    if key not in self.links:
                        self.links[key] = dict(tab_id=key[1], group_id=h, position=pos, added_at=ts, url=t["url"])

    # derived views
    def combined_tags(self, g):
        words = re.split(r"[ \t\r\n]+", g["name"])
        return sorted(set(g["tags"]) | set(words), key=byte_key)

    def latest(self):
        best = {}
        for g in self.groups.values():
            k = g["name"].lower()
            key = (g["saved_at"] is not None, g["saved_at"] or dt.datetime.min, g["created_at"], g["id"])
            if k not in best or key > best[k][0]:
                best[k] = (key, g)
        return {k: v[1] for k, v in best.items()}

    def url_tags(self):
        out = {}
        for link in self.links.values():
            g = self.groups[link["group_id"]]
            out.setdefault(link["url"], set()).update(self.combined_tags(g))
        return {u: sorted(t, key=byte_key) for u, t in out.items()}
