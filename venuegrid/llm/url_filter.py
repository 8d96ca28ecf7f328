"""URL filter: site rules first, then a classifier on character n-grams.

A rule allows or blocks a host, its subdomains and the paths that begin with
the rule's path. URLs without a rule are judged by logistic regression on
hashed character n-grams of host and path, learned from a small table of
labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.common import ascii_lower, read

#: Host, path and verdict of each rule.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Labelled URLs to learn from, host and path, by kind of site. The hosts are made up after the names such sites commonly have.
BLOCKED = {
    "gambling": (
        "jackpot-palace.example/slots", "online-roulette.example/play", "pokerroom.example/en/tables", "blackjack-vegas.example/bonus",
        "royal-jackpots.example/spins", "livebaccarat.example/lobby", "gambling-tips.example/odds", "slotmachines.example/mega", "sportsbook.example/odds/football",
    ),
    "medicines": (
        "viagra-online.example/order", "buy-cialis.example/en/generic", "discount-pharmacy.example/rx", "no-prescription-meds.example/cart",
        "generic-viagra.example/buy", "steroids-store.example/shop", "diet-capsules.example/miracle", "rx-meds24.example/order", "weightloss-miracle.example/offer",
    ),
    "pornography": (
        "porn-videos.example/hd", "hotsex-cams.example/live", "xxx-movies.example/en/9", "sexchat.example/room", "nude-girls.example/gallery",
        "escort-girls.example/city", "hardcore-porn.example/clips", "livecams-xxx.example/join", "sexy-singles.example/meet",
    ),
    "advertising": (
        "adserver.example/click", "popunder-media.example/banner", "clickbanner.example/serve", "doubleclicks.example/pixel.gif",
        "banner-exchange.example/impression", "ad-network.example/redirect", "popup-traffic.example/tag", "clickserve.example/beacon",
    ),
    "phishing": (
        "secure-login-verify.example/account", "account-update-bank.example/signin", "paypa1-secure.example/confirm", "verify-your-account.example/login.php",
        "phishing-kit.example/panel", "wallet-recovery.example/seed", "signin-support.example/password", "bank-verification.example/secure",
    ),
    "malware": (
        "keygen-download.example/crack", "warez-cracks.example/serial", "codec-installer.example/setup.exe", "registry-cleaner.example/fix.exe",
        "cracked-software.example/full", "trojan-loader.example/run.exe", "torrent-keygens.example/patch", "driver-updater.example/install.exe",
    ),
    "money": (
        "payday-loans.example/apply", "instant-cash-loan.example/today", "get-rich-quick.example/secret", "crypto-doubler.example/invest",
        "fast-credit.example/approve", "forex-millionaire.example/signals", "replica-watches.example/rolex", "fake-designer-bags.example/sale",
    ),
    "links": (
        "seo-backlinks.example/buy", "link-exchange.example/submit", "article-spinner.example/seo", "backlink-network.example/pbn",
        "buy-followers.example/instagram", "cheats-generator.example/coins", "link-directory-seo.example/add", "traffic-exchange.example/hits",
    ),
}
ALLOWED = {
    "news": (
        "daily-herald.example/politics/2041", "evening-post.example/fr/culture", "city-journal.example/en/articles/5", "press-agency.example/world",
        "sports-news.example/football/results", "news.example/en/economy/77", "the-observer.example/opinion", "morning-star.example/letters", "weekly-review.example/books",
    ),
    "learning": (
        "university.example/physics/course-3", "open-courses.example/en/algebra", "high-school.example/timetable", "encyclopedia.example/en/river",
        "language-learning.example/de/verbs", "medical-school.example/anatomy", "public-library.example/catalogue/12", "math-tutor.example/lesson/4", "dictionary.example/en/word",
    ),
    "health": (
        "city-hospital.example/contact", "family-doctor.example/appointments", "health-advice.example/en/flu", "dental-clinic.example/team",
        "sexual-health.example/en/advice", "pharmacy-museum.example/visit", "yoga-studio.example/classes", "nursing-home.example/about",
    ),
    "trade": (
        "book-shop.example/novels", "wine-shop.example/red", "bike-store.example/en/repairs", "garden-centre.example/roses", "online-bakery.example/menu",
        "shoe-maker.example/boots", "coffee-roasters.example/beans", "flower-delivery.example/order", "second-hand-books.example/cart", "watch-repair.example/prices",
    ),
    "culture": (
        "city-museum.example/visit", "m.theatre.example/tonight", "orchestra.example/concerts/9", "film-festival.example/en/programme", "poetry.example/es/versos",
        "jazz-club.example/live", "art-gallery.example/gallery", "folk-dance.example/groups", "movie-reviews.example/en/312", "radio.example/en/shows/19",
    ),
    "computing": (
        "docs.compiler.example/manual/loops", "open-source.example/download", "linux-forum.example/thread/812", "code-review.example/patch",
        "web-hosting.example/support", "data-science.example/notebooks", "software-updates.example/release-notes", "password-manager.example/help", "network-tools.example/ping",
    ),
    "public life": (
        "www.council.example/minutes/2020", "tax-office.example/forms", "city-transport.example/en/times", "weather-service.example/forecast",
        "national-bank.example/rates", "credit-union.example/branches", "fire-department.example/safety", "patent-office.example/search", "parliament.example/debates",
    ),
    "leisure": (
        "cycling-club.example/routes", "chess.example/openings", "recipes.example/bread", "blog.gardener.example/en/herbs", "hiking-trails.example/map",
        "astronomy.example/moon", "nature.example/en/birds/644", "board-games.example/rules", "travel-diary.example/es/madrid", "dog-training.example/puppies",
        "knitting-patterns.example/scarf", "bird-watching.example/fr/18", "card-games.example/bridge", "horse-riding.example/lessons",
    ),
}
SIZE = 1 << 15


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def apply_rules(host: Column, path: Column, rules: Iterable[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule (host and path) that fits, and its verdict; nulls where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, start, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        rule, verdict = F.when(fits, site + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def url_grams(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of 3 to 5 characters, host and path apart."""
    grams = {part + text[i : i + n] for part, text in (("h", f"^{host}$"), ("p", f"{path}$")) for n in (3, 4, 5) for i in range(len(text) - n + 1)}
    return np.array([crc32(g.encode("utf-8", "replace")) % SIZE for g in sorted(grams)], np.int64)


def split_label(url: str) -> tuple[str, str]:
    """Host and path of a labelled URL."""
    host, slash, path = url.partition("/")
    return host, slash + path


def every(table: dict[str, tuple[str, ...]]) -> list[str]:
    return [url for urls in table.values() for url in urls]


def fit_urls(blocked: Iterable[str] = every(BLOCKED), allowed: Iterable[str] = every(ALLOWED), steps: int = 1000, decay: float = 1e-4) -> np.ndarray:
    """Weights by hashed n-gram, the bias last, that tell ``blocked`` URLs from ``allowed`` ones."""
    rows = [(u, 1.0) for u in blocked] + [(u, 0.0) for u in allowed]
    grams = [url_grams(*split_label(u)) for u, _ in rows]
    known = np.unique(np.concatenate(grams))
    x = np.zeros((len(rows), len(known) + 1))
    for row, found in zip(x, grams):
        row[np.searchsorted(known, found)] = 1 / np.sqrt(len(found))
    x[:, -1] = 1
    y, w = np.array([label for _, label in rows]), np.zeros(x.shape[1])
    for _ in range(steps):
        w -= 2.0 * (x.T @ (1 / (1 + np.exp(-(x @ w))) - y) / len(rows) + decay * w)
    weights = np.zeros(SIZE + 1)
    weights[known], weights[-1] = w[:-1], w[-1]
    return weights


def url_score(weights: np.ndarray, host: str, path: str) -> float:
    """The chance that a URL should be blocked."""
    grams = url_grams(host, path)
    return 1 / (1 + np.exp(-(weights[grams].sum() / np.sqrt(max(len(grams), 1)) + weights[-1])))


def block_score(weights: np.ndarray):
    """``url_score`` as a pandas function of host and path."""
    @F.pandas_udf("double")
    def score(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([url_score(weights, h, p) for h, p in zip(host, path)], dtype=float)

    return score


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, weights: np.ndarray | None = None) -> DataFrame:
    """``page_id`` with the host, path, rule, score and verdict (allow or block) of its ``url``.

    URLs without a host are judged like any other, by the classifier. Its
    ``weights`` come from ``fit_urls``, which takes your own labelled URLs; the
    built-in ones only show common kinds of unwanted sites.
    """
    weights = fit_urls() if weights is None else weights
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = apply_rules(F.col("host"), F.col("path"), rules)
    parts = parts.select("*", rule.alias("rule"), says.alias("_says"), block_score(weights)("host", "path").alias("score"))
    verdict = F.coalesce("_says", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return parts.withColumn("verdict", verdict).drop("_says")


def held_out_kinds() -> dict[str, float]:
    """For each kind of site, the share of its URLs judged rightly when the kind is left out of the fit."""
    out = {}
    for table in (BLOCKED, ALLOWED):
        for kind, urls in table.items():
            rest = [every({k: u for k, u in t.items() if t is not table or k != kind}) for t in (BLOCKED, ALLOWED)]
            weights = fit_urls(*rest)
            right = [bool(url_score(weights, *split_label(u)) >= 0.5) == (table is BLOCKED) for u in urls]
            out[kind] = sum(right) / len(urls)
    return out


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read(spark, root, "pages"))
