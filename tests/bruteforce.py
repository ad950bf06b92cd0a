"""Plain-Python, one-step-at-a-time versions of the sync rules.

They follow the rules literally (loop over pulls in order, apply each
snapshot in turn) on small collected inputs, as an independent check of
the distributed jobs. Page de-duplication is taken from the library so
that both sides see the same page copies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

from playlog.sources.pages import dedupe_pages

INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")


def parse_instant(text):
    if text is None or not INSTANT.match(text):
        return None
    body = text[:-1] if text.endswith("Z") else text
    date, _, rest = body.partition("T")
    hms, _, frac = rest.partition(".")
    try:
        base = dt.datetime.fromisoformat(f"{date}T{hms}")
    except ValueError:
        return None
    micros = int((frac + "000000")[:6]) if frac else 0
    return base.replace(microsecond=micros)


def credit(track):
    names = ["None" if a["name"] is None else a["name"] for a in (track["artists"] or [])]
    return ", ".join(sorted(names))


def song_key(track):
    if track is None:
        return None
    if track["id"] is not None:
        return track["id"]
    if track["is_local"]:
        text = f"{track['name'] if track['name'] is not None else 'None'}:{credit(track)}:None"
        return "local:" + hashlib.sha256(text.encode("utf8")).hexdigest()
    return None


def pages(spark_df, keys):
    return [r.asDict(recursive=True) for r in dedupe_pages(spark_df, keys).collect()]


def _naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def cursor_complete(play_pages):
    by_pull = defaultdict(list)
    for p in play_pages:
        by_pull[p["pull_id"]].append(p)
    out = {}
    for pull, ps in by_pull.items():
        ps.sort(key=lambda p: p["page_no"])
        ok = [p["page_no"] for p in ps] == list(range(len(ps)))
        for i, p in enumerate(ps):
            body = p["body"]
            if body["error"] is not None or body["items"] is None:
                ok = False
            ended = body["cursors"] is None or body["cursors"]["before"] is None
            if ended != (i == len(ps) - 1):
                ok = False
            if i > 0:
                prev = ps[i - 1]["body"]["cursors"]
                if prev is None or p["request_cursor"] != prev["before"]:
                    ok = False
        out[pull] = (ps[0]["user_id"], ok)
    return out


def play_sync(play_pages, listening_rows):
    """Sequential anchor rule. Returns (added rows, report rows)."""
    status = cursor_complete(play_pages)
    items = defaultdict(list)
    for p in play_pages:
        if not status[p["pull_id"]][1]:
            continue
        for pos, it in enumerate(p["body"]["items"] or []):
            track = it["track"]
            key = song_key(track)
            when = parse_instant(it["played_at"])
            if track is None or key is None or when is None:
                continue
            items[p["pull_id"]].append(((p["page_no"], pos), when, key))
    anchor = defaultdict(lambda: None)
    for r in listening_rows:
        t = _naive(r["played_at"])
        if anchor[r["user_id"]] is None or t > anchor[r["user_id"]]:
            anchor[r["user_id"]] = t
    pulls = sorted((pull for pull, (_, ok) in status.items() if ok))
    added, report = [], []
    for pull in pulls:
        user = status[pull][0]
        feed = sorted(items[pull])
        a = anchor[user]
        rows, matched = [], False
        for pos, when, key in feed:
            if a is not None and when == a:
                matched = True
                break
            rows.append((user, pull, pos[0], pos[1], key, when))
        newest = feed[0][1] if feed else None
        report.append((
            user, pull, matched, len(rows), newest, not matched,
            None if matched else a,
            None if matched or not rows else rows[-1][5],
        ))
        added.extend(rows)
        for r in rows:
            if anchor[user] is None or r[5] > anchor[user]:
                anchor[user] = r[5]
    return added, report


def offset_complete(pages_, keys):
    groups = defaultdict(list)
    for p in pages_:
        groups[tuple(p[k] for k in keys)].append(p)
    out = {}
    for key, ps in groups.items():
        ps.sort(key=lambda p: p["page_no"])
        ok = [p["page_no"] for p in ps] == list(range(len(ps)))
        got = 0
        for p in ps:
            if p["body"]["error"] is not None or p["body"]["items"] is None:
                ok = False
            got += len(p["body"]["items"] or [])
        last = ps[-1]["body"]
        total = last["total"] if last["error"] is None else None
        out[key] = ok and total is not None and got == total
    return out


def playlist_sync(playlist_pages, item_pages, stored_rows):
    """Snapshot-by-snapshot application. Returns (additions, removals, membership)."""
    listed = defaultdict(dict)
    for p in playlist_pages:
        if p["body"]["error"] is not None or p["body"]["items"] is None:
            continue
        for pos, pl in enumerate(p["body"]["items"]):
            if pl["id"] is not None:
                listed[p["pull_id"]].setdefault(pl["id"], p["request_offset"] + pos)
    complete = offset_complete(item_pages, ["pull_id", "playlist_id"])
    entries = defaultdict(list)
    for p in item_pages:
        if p["body"]["error"] is not None or p["body"]["items"] is None:
            continue
        for pos, it in enumerate(p["body"]["items"]):
            key = song_key(it["track"])
            if key is None:
                continue
            entries[(p["pull_id"], p["playlist_id"])].append(
                (p["request_offset"] + pos, key, parse_instant(it["added_at"]), p["user_id"])
            )
    snaps = sorted(
        (pull, pl) for (pull, pl), ok in complete.items() if ok and pl in listed.get(pull, {})
    )
    membership = defaultdict(list)
    for r in stored_rows:
        membership[r["playlist_id"]].append((r["song_id"], _naive(r["added_at"])))
    additions, removals = [], []
    by_playlist = defaultdict(list)
    for pull, pl in snaps:
        by_playlist[pl].append(pull)
    for pl, pulls in by_playlist.items():
        for pull in sorted(pulls):
            rows = sorted(entries[(pull, pl)])
            ids = {r[1] for r in rows}
            before = {s for s, _ in membership[pl] if s is not None}
            for s in sorted(before - ids):
                removals.append((pull, pl, s))
            membership[pl] = [(s, a) for s, a in membership[pl] if s is None or s in ids]
            for pos, s, added_at, _ in rows:
                if s not in before:
                    additions.append((pull, pl, pos, s, added_at))
                    membership[pl].append((s, added_at))
    final = [(s, pl, a) for pl, rows in membership.items() for s, a in rows]
    return additions, removals, final
