"""URL filters: glob rules run as one bit-parallel automaton (Shift-And) over every URL.

All rules are laid out in one long bit mask of 64-bit words, one bit for each
character to match.  Each step reads one character of every URL of a batch and
moves all rules on at once, so the cost depends on the length of the URLs and
the number of mask words, not on how many rules match.

A rule is a host with an optional leading ``*.`` and a path, such as
``*.example.com/en/*``.  ``*`` in the host matches any characters but ``/``;
``*`` in the path matches anything.  A rule fits a whole URL, so one that is
to match a path's beginning ends in ``*``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``name`` is what reports show; among the rules that fit, the greatest ``rank`` wins, then the first."""

    name: str
    glob: str
    verdict: str
    rank: int


def subtree(place: str, verdict: str) -> list[Rule]:
    """Rules for a host with all its subdomains, and for paths that start like the given one."""
    return [Rule(place, f"{lead}{place}*", verdict, 1000 + len(place)) for lead in ("", "*.")]


def general(name: str, *globs: str, verdict: str = "block", rank: int = 1) -> list[Rule]:
    """Rules under one name that hold for all sites and give way to those for single ones."""
    return [Rule(name, glob, verdict, rank) for glob in globs]


# Addresses that rarely hold prose: gambling and adult sites, logins, baskets, feeds and files of other kinds.
# A host can come without a path, and a part of a path can be its first or a later one: two globs each.
DEFAULT_RULES = (
    *(rule for word in ("casino", "poker", "porn", "xxx", "sportbets", "sportsbets", "freebets", "livebets",
                        "onlinebets", "betsson", "betsafe")
      for rule in general(word, f"*{word}*", f"*{word}*/*")),
    # Many other names hold these letters (alphabets, tibetsociety), so the word has to stand alone or at a hyphen.
    *general("bets", *(f"{lead}bets{end}*{path}" for lead in ("", "*.", "*-") for end in ".-" for path in ("", "/*"))),
    # Names that only share letters with a word above: places, a plant, a furniture shop and a given name.
    *(rule for word in ("pornic", "pornainen", "pokeroot", "xxxlutz", "siriporn")
      for rule in general(word, f"*{word}*", f"*{word}*/*", verdict="allow", rank=2)),
    # These words end with their part of the path or before its ending: /cart, /cart/1 and /cart.php, not /cartoons.
    *(rule for start in ("/login", "/signin", "/cart", "/checkout") for end in ("", "/*", ".*", ";*")
      for rule in general(start, f"*{start}{end}", f"*/*{start}{end}", rank=3)),
    *general("/feed/", "*/feed/*", "*/*/feed/*", rank=3),
    *(rule for ending in (".xml", ".json", ".jpg", ".png", ".gif", ".css", ".js", ".zip", ".exe")
      for rule in general(ending, f"*/*{ending}", rank=3)),
)


class Automaton:
    """Shift-And masks of a list of globs, over the UTF-8 bytes of ``host/path``."""

    def __init__(self, globs: list[str]):
        symbols: list[int] = []  # the byte that each bit waits for
        starts, ends, any_byte, in_host = [], [], [], []
        for glob in globs:
            slash = glob.find("/")
            starts.append(len(symbols))
            symbols.append(-1)  # the state before any character
            for i, byte in enumerate(glob.encode()):
                if byte == ord("*"):
                    (in_host if slash < 0 or i < slash else any_byte).append(len(symbols) - 1)
                else:
                    symbols.append(byte)
            ends.append(len(symbols) - 1)
        self.words = (len(symbols) + 63) // 64
        self.ends = np.array(ends)
        self.start = self._mask(starts)
        self.step = np.stack([self._mask([i for i, s in enumerate(symbols) if s == byte]) for byte in range(256)])
        self.stay = np.tile(self._mask(any_byte) | self._mask(in_host), (256, 1))
        self.stay[ord("/")] = self._mask(any_byte)

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def fits(self, texts: list[bytes]) -> np.ndarray:
        """Which globs fit each text as a whole: a boolean matrix, one row per text."""
        lengths = np.array([len(t) for t in texts], int)
        order = np.argsort(-lengths, kind="stable")
        joined = np.frombuffer(b"".join(texts), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        alive = len(texts)  # texts are sorted by length, so those that still have characters come first
        for i in range(int(lengths.max(initial=0))):
            while lengths[order[alive - 1]] <= i:
                alive -= 1
            byte, now = joined[begins[:alive] + i], state[:alive]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:alive] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.empty((len(texts), len(self.ends)), bool)
        found[order] = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)
        return found


def host_and_path(url) -> tuple:
    """Columns of the canonical host (A-Z lower-cased) and path; both empty without ``://`` or for a null URL."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: list[Rule], *, default: str = "allow", page_id: str = "page_id",
                url: str = "url") -> DataFrame:
    """One row per input row: ``page_id, host, path, rule, verdict``.

    ``rule`` names the best rule that fits, else it is null and the verdict is
    ``default``.  A null or broken URL has an empty host and path.  Null ids and
    repeated rows are kept; other columns are ignored.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda rule: -rule.rank)
    names = np.array([rule.name for rule in ranked] + [None], object)
    verdicts = np.array([rule.verdict for rule in ranked] + [default], object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Automaton([rule.glob for rule in ranked])
        for batch in batches:
            fits = automaton.fits([t.encode() for t in batch["host"] + batch["path"]])
            best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked))
            yield batch.assign(rule=names[best], verdict=verdicts[best])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"page_id {kind}, host string, path string, rule string, verdict string")
