"""Straightforward versions of the corpus operators, row by row in plain Python."""

import hashlib
import re
import zlib
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    threes = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if threes[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def host_path(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return ascii_lower(host), path


def url_rule(url, rules):
    host, path = host_path(url)
    fits = []
    for verdict, rule in rules:
        own, slash, rest = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
            fits.append((own.count("."), len(rest), verdict, rule))
    return (max(fits)[3], max(fits)[2]) if fits else (None, "allow")


def chats(rows):
    """Per conversation: n_turns, turns_sha256, loss_chars and loss_sha256 of ``(conv, turn, role, text)`` rows."""
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        loss = "".join(x for _, r, x in own if r == "assistant")
        out[conv] = len(own), sha256("".join(f"{r}\n{x}\n" for _, r, x in own)), len(loss), sha256(loss)
    return out


def secrets(text):
    """The plain secrets of a text, in order, as ``kind:start:end``."""
    kinds = {"assign": (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
                        r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, g, least)) in enumerate(kinds.items())
             for m in re.finditer(p, text or "") if len(m[g]) >= least]
    return [x[2] for x in sorted(found)]


def passages(text, items, size=13):
    """n_words, n_hit and the ids of the items that occur."""
    words = TERM.findall(ascii_lower(text or ""))
    hit, ids = set(), set()
    for item, body in items:
        own = TERM.findall(ascii_lower(body or ""))
        for k in range(max(1, len(own) - size + 1) if own else 0):
            part = own[k:k + size]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    ids.add(str(item))
    return len(words), len(hit), sorted(ids)


def repeats(texts, length):
    """Per text: bytes, removed bytes, removed runs and the digest of the rest."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[k:k + length] for b in data for k in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = bytearray(b" " * len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = b"x" * length
        out.append((len(b), gone.count(b"x"), len(gone.split()), sha256(bytes(x for x, g in zip(b, gone) if g == 32))))
    return out


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
