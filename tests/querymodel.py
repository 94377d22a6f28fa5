"""Brute-force Python versions of the batch reports, for the tests.

Reads the parquet tables with pyarrow and computes each report with plain
loops over rows, from the reports' specifications.  Slow but obvious.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

import textmodel as M

UTC = dt.timezone.utc


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def naive(ts):
    return None if ts is None else ts.astimezone(UTC).replace(tzinfo=None)


class Model:
    def __init__(self, folder):
        self.folder = folder
        self.raw = table(folder, "raw_messages")
        self.stop = M.load_stop(r["word"] for r in table(folder, "stop_words"))
        for r in self.raw:
            r["author_id"], r["text"] = M.parse(r["value"])
            r["ts"] = naive(r["timestamp"])
            r["clean"] = None if r["text"] is None else M.clean_pass(r["text"], self.stop)
            r["id"] = f"{r['topic']}/{r['partition']}/{r['offset']}"

    # -- shared
    def kept(self):
        return [r for r in self.raw if r["clean"]]

    def positions(self, rows=None):
        seen = {}
        for r in rows if rows is not None else self.raw:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
        return list(seen.values())

    # -- reports
    def clean_text(self):
        return Counter((r["author_id"], r["clean"]) for r in self.kept())

    def word_count(self):
        return Counter(w for r in self.kept() for w in r["clean"].split(" "))

    def word_count_per_author(self):
        return Counter((r["author_id"], w) for r in self.kept() for w in r["clean"].split(" "))

    def top(self, counts, k):
        values = sorted(counts.values(), reverse=True)
        out = {}
        for key, v in counts.items():
            rank = 1 + sum(1 for x in values if x > v)
            if rank <= k:
                out[key] = (v, rank)
        return out

    def vocabulary(self):
        per = defaultdict(list)
        for r in self.kept():
            per[r["author_id"]].extend(r["clean"].split(" "))
        return {a: (len(set(ws)), len(ws)) for a, ws in per.items()}

    def drop_report(self):
        out = defaultdict(lambda: [0, 0, 0])
        for r in self.raw:
            o = out[r["author_id"]]
            o[0] += 1
            o[1] += r["text"] is not None
            o[2] += bool(r["clean"])
        return {a: (v[0], v[1], v[2], v[1] - v[2]) for a, v in out.items()}

    @staticmethod
    def hour(ts):
        return ts.replace(minute=0, second=0, microsecond=0)

    def hourly(self):
        out = defaultdict(lambda: [0, 0, set()])
        for r in self.raw:
            o = out[self.hour(r["ts"])]
            o[0] += 1
            o[1] += bool(r["clean"])
            if r["author_id"] is not None:
                o[2].add(r["author_id"])
        return {h: (v[0], v[1], len(v[2])) for h, v in out.items()}

    def trending(self):
        per = defaultdict(Counter)
        for r in self.kept():
            per[self.hour(r["ts"])].update(r["clean"].split(" "))
        out = {}
        for h, c in per.items():
            for w, (v, rank) in self.top(c, 10).items():
                out[(h, w)] = (v, rank)
        return out

    def rule_hits(self):
        hits = [0] * len(M.RULES)
        for r in self.raw:
            if r["text"] is None:
                continue
            s = r["text"].lower()
            for i, (pat, rep) in enumerate(M.RULES):
                if re.search(pat, s):
                    hits[i] += 1
                s = re.sub(pat, rep, s)
        return {i + 1: h for i, h in enumerate(hits)}

    def noise_counts(self):
        out = defaultdict(lambda: [0, 0, 0])
        for r in self.raw:
            if r["text"] is None:
                continue
            low = r["text"].lower()
            o = out[r["author_id"]]
            o[0] += 1
            o[1] += sum(1 for _ in M.URL.finditer(low))
            o[2] += sum(1 for _ in M.MENTION.finditer(M.URL.sub("", low)))
        return {a: tuple(v) for a, v in out.items()}

    def activity(self):
        out = {}
        for r in self.positions():
            a = r["author_id"]
            n, lo, hi = out.get(a, (0, r["ts"], r["ts"]))
            out[a] = (n + 1, min(lo, r["ts"]), max(hi, r["ts"]))
        return out

    def late(self):
        per = defaultdict(list)
        for r in self.positions():
            per[(r["topic"], r["partition"])].append(r)
        out = {}
        for k, rows in per.items():
            rows.sort(key=lambda r: r["offset"])
            mx, late, worst = None, 0, 0.0
            for r in rows:
                if mx is not None and r["ts"] < mx:
                    late += 1
                    worst = max(worst, (mx - r["ts"]).total_seconds())
                mx = r["ts"] if mx is None else max(mx, r["ts"])
            out[k] = (len(rows), late, worst)
        return out

    def retried(self):
        per = defaultdict(set)
        for r in self.raw:
            per[(r["partition"], r["key"], r["value"])].add(r["offset"])
        return {k: (len(v), min(v), max(v)) for k, v in per.items() if len(v) >= 2}

    def commits(self):
        best = {}
        for c in table(self.folder, "committed_offsets"):
            k = (c["topic"], c["partition"])
            cand = (naive(c["committed_at"]), c["offset"])
            if k not in best or cand > best[k]:
                best[k] = cand
        return best

    def lag(self):
        eff = self.commits()
        per = defaultdict(set)
        for r in self.raw:
            per[(r["topic"], r["partition"])].add(r["offset"])
        out = {}
        for k, offs in per.items():
            c = eff.get(k, (None, None))[1]
            first, end = min(offs), max(offs) + 1
            pending = sum(1 for o in offs if c is None or o >= c)
            out[k] = (first, end, c, end - (first if c is None else c), pending)
        return out

    def resume(self):
        eff = self.commits()
        out = {}
        for r in self.positions():
            c = eff.get((r["topic"], r["partition"]), (None, None))[1]
            if (c is None or r["offset"] >= c) and r["clean"]:
                out[(r["topic"], r["partition"], r["offset"])] = (r["author_id"], r["clean"])
        return out

    def backfill(self):
        return {r["id"]: (r["topic"], r["partition"], r["offset"], r["ts"], r["author_id"], r["clean"])
                for r in self.positions() if r["clean"]}

    def store(self):
        return table(self.folder, "message_store")

    def reclean(self):
        return {s["id"]: (s["text"], M.clean_pass(s["text"], self.stop))
                for s in self.store() if s["text"] is not None}

    def fixed_point(self):
        out = {}
        for s in self.store():
            if s["text"] is None:
                continue
            t, n = s["text"], 0
            while True:
                nxt = M.clean_pass(t, self.stop)
                if nxt == t:
                    break
                t, n = nxt, n + 1
            out[s["id"]] = (t, n)
        return out

    def drift(self):
        fresh = self.backfill()
        return {s["id"]: (s["text"], fresh[s["id"]][5]) for s in self.store()
                if s["id"] in fresh and s["text"] != fresh[s["id"]][5]}

    def upsert(self):
        out = {s["id"]: (s["author_id"], s["text"]) for s in self.store()}
        for i, v in self.backfill().items():
            out[i] = (v[4], v[5])
        return out

    # -- lexicons
    def pos(self):
        best = {}
        tags = defaultdict(set)
        for r in table(self.folder, "pos_lexicon"):
            tags[r["word"]].add(r["tag"])
            cand = (-r["freq"], r["tag"])
            if r["word"] not in best or cand < best[r["word"]]:
                best[r["word"]] = cand
        return {w: (b[1], len(tags[w])) for w, b in best.items()}

    def lemmas(self):
        per = defaultdict(set)
        for r in table(self.folder, "lemma_lexicon"):
            per[(r["word"], r["pos"])].add(r["lemma"])
        return {k: (min(v, key=lambda x: (len(x), x)), len(v)) for k, v in per.items()}

    def tag(self, w, pos=None):
        pos = pos or self.pos()
        return pos[w][0] if w in pos else "NN"

    def lemma_of(self, w, pos, lem):
        t = pos[w][0] if w in pos else "NN"
        p = "v" if "v" in t.lower() else "n"
        return lem[(w, p)][0] if (w, p) in lem else w

    def content_words(self):
        pos = self.pos()
        keep = set(("NN NNP NNPS NNS JJ JJR JJS VB VBD VBG VBN VBP VBZ").split())
        out = Counter()
        for r in self.kept():
            s = " "
            for w in r["clean"].split():
                if (pos[w][0] if w in pos else "NN") in keep:
                    s += w + " "
            out[(r["author_id"], s)] += 1
        return out

    def lemmatized(self):
        pos, lem = self.pos(), self.lemmas()
        return Counter((r["author_id"], " ".join(self.lemma_of(w, pos, lem) for w in r["clean"].split()))
                       for r in self.kept())


def json_members(value):
    """Parsed JSON object as an ordered list of (name, value) pairs."""
    return json.loads(value, object_pairs_hook=list)
