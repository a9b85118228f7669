"""URL filters: pattern rules that only run where a rare word of theirs occurs.

A rule is a regular expression over host and path, with the whole words that every match
contains.  Each rule is filed under the rarest of its words, counted over the URLs at hand.
The words of a URL fetch the rules filed under them, and only those expressions are run.

Rules for a host and path prefix come first, the longest winning; then blocking patterns for names of
hosts and for pages.
URLs that no rule matches are allowed.  Everything is DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"
_SEPARATOR = "[^a-zA-Z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path written together; each match contains all of ``words``."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0  #: of the rules that match, the one of highest rank decides; then the name that sorts first


def host_rule(name: str, verdict: str) -> UrlRule:
    """A rule like ``example.net/en/``: that host and its subdomains, where the path starts like this."""
    host, slash, path = name.partition("/")
    words = [w for w in re.split(_SEPARATOR, f"{host}{slash}{path}") if w]
    if path and path[-1].isalnum():
        words.pop()  # a longer word of the URL may start like it
    return UrlRule(name, verdict, rf"^(?:[^/]*\.)?{re.escape(host + slash + path)}", tuple(words), len(name))


#: Beside a word of unwanted hosts in one name, these tell that the host is about the matter or against it.
ABOUT_WORDS = (
    "against anti awareness ban blocker carbon cleaner education fact filter help law lawyer laws museum news policy prevention protection "
    "radiocarbon radiometric recovery remover removal report research safety school stop support university wiki"
)


def word_rule(word: str) -> UrlRule:
    """Blocks hosts with ``word``, or words joined by hyphens, as whole parts of a name between dots.

    Names that also have one of :data:`ABOUT_WORDS`, such as ``anti-phishing``, are not meant.
    """
    about = rf"(?![^./]*\b(?:{ABOUT_WORDS.replace(' ', '|')})\b)"
    return UrlRule(f"*{word}*", BLOCK, rf"^(?:[^/]*\.)?{about}(?:[^./]*-)?{word}(?=[./-]|$)", tuple(word.split("-")))


def page_rule(name: str, pattern: str, *words: str) -> UrlRule:
    """Blocks pages of any host where ``pattern`` matches from the start of some part of the path."""
    return UrlRule(name, BLOCK, rf"^[^/]+/(?:[^/]*/)*{pattern}", words)


#: Rules for known hosts.
HOST_RULES = (
    host_rule("net/", BLOCK), host_rule("example.net/en/", ALLOW),
    host_rule("example.com/de/", BLOCK), host_rule("org/fr/", ALLOW),
)
#: Words in names of unwanted hosts by category.  Words that ordinary hosts use too stand with another one.
SPAM_WORDS = {
    "adult": "adult adults bdsm camgirl camgirls camsex erotic erotica erotik escort escorts fetish gangbang hardcore-sex hentai "
             "milf milfs nude nudes nsfw onlyfans porn porno pornos pornstar sex sexcam sexcams sexe sexo sexshop sexy "
             "striptease webcam-girls xnxx xvideos xxx",
    "dating": "casual-dates citas-online datingsite flirt flirting hookup hookups dating matchmaking mail-order-brides partnersuche "
              "rencontres singles singleborse sugardaddy swingers",
    "gambling": "apuestas baccarat bet bets betting bingo blackjack bookmaker bookmakers casino freespins gambling jackpot jackpots "
                "lotto lottery poker roulette slots sportsbook sportwetten togel tragaperras wetten",
    "pharmacy": "buy-drugs canadian-pharmacy cheap-drugs cheap-meds cheap-pharmacy cialis discount-pharmacy diet-pills kamagra "
                "levitra online-pharmacy pharmacy-online phentermine pills sildenafil tadalafil tramadol viagra xanax",
    "advertising": "adclick adclicks adnetwork ads adserv adserver adservers adservice advert adverts adsystem adtrack adtracker "
                   "banner-exchange banners clickserver doubleclick popads popunder popunders popups tracking-pixel",
    "malware": "adware exploit-kit free-antivirus keylogger malware phishing scareware spyware",
    "piracy": "crackz free-movies-online full-crack keygen keygens nulled serialz torrent-download warez",
    "fraud": "cheap-replica essay-writing fake-id get-rich make-money-fast payday-loan payday-loans quick-cash replica-watches scam scams",
    "spam": "buy-backlinks buy-followers buy-likes link-farm linkfarm seo-links spam spammer spammers",
}
#: Medicines that shops advertise on pages of other people's hosts.
SOLD_MEDICINES = "cialis kamagra levitra phentermine sildenafil tadalafil tramadol viagra xanax".split()
PAGE_RULES = (
    *(page_rule(f"/sale of {drug}", rf"(?=[^/]*\b(?:buy|cheap|discount|order|online)\b)[^/]*\b{drug}\b", drug) for drug in SOLD_MEDICINES),
    page_rule("/*.torrent", r"[^/]+\.torrent$", "torrent"),
    page_rule("/ad click", r"(?:ads?|adserver|banners?)/(?:[^/]*/)*click\b", "click"),
    page_rule("/ad redirect", r"(?:ads?|adserver|banners?)/(?:[^/]*/)*redirect\b", "redirect"),
    page_rule("/cracked software", r"(?=[^/]*\b(?:crack|keygen|serial)\b)[^/]*\bdownload\b", "download"),
)
RULES = (*HOST_RULES, *PAGE_RULES, *(word_rule(word) for words in SPAM_WORDS.values() for word in words.split()))


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty for NULL and without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def rule_table(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    """The rules as rows; they are code or settings, so they fit into one plan."""
    rows = [
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
                 F.array(*map(F.lit, r.words)).alias("words"), F.lit(r.rank).alias("rank"))
        for r in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(urls: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Verdict of every distinct ``host`` and ``path`` of ``urls`` that a rule matches.

    One row for each: ``host``, ``path``, ``rule`` (its name) and ``verdict``.  URLs that are
    missing here are allowed.  NULL hosts and paths match nothing.
    """
    spark = urls.sparkSession
    distinct = urls.select("host", "path").where(F.length("host") > 0).distinct()
    words = distinct.withColumn("subject", F.concat("host", "path")).withColumn(
        "word", F.explode(F.array_distinct(F.split("subject", _SEPARATOR)))
    )
    table = F.broadcast(rule_table(spark, rules))
    needed = table.select(F.explode("words").alias("word")).distinct()
    counts = words.join(F.broadcast(needed), "word").groupBy("word").agg(F.count("*").alias("n"))
    filed = (
        table.withColumn("word", F.explode("words")).join(F.broadcast(counts), "word", "left")
        .groupBy("rule", "verdict", "pattern", "rank")
        .agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word"))
    )
    matches = words.join(F.broadcast(filed), "word").where(F.rlike("subject", F.col("pattern")))
    best = F.min_by(F.struct("rule", "verdict"), F.struct(-F.col("rank"), "rule"))
    return matches.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every page's URL; ``rule`` names the host rule behind it, ``pattern`` another rule."""
    host, path = host_and_path("url")
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", host.alias("host"), path.alias("path"))
    judged = pages.join(judge_urls(pages).withColumnRenamed("rule", "found"), ["host", "path"], "left")
    by_host = F.col("found").isin([r.name for r in HOST_RULES])
    return judged.select(
        "page_id", "host", "path", F.when(by_host, F.col("found")).alias("rule"),
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"), F.when(~by_host, F.col("found")).alias("pattern"),
    )
