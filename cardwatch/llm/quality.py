"""Document quality: what the text says, weighed with what its site and section are like.

A logistic classifier reads simple measures of the text. Its verdicts are
averaged per site and per section of a site. Sites with few documents are drawn
towards the average of all, and sections towards their site, by as much as
chance alone would make them differ (empirical Bayes). A document's chance to
be good combines its own evidence with the posterior of its section.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.labels import labelled_sample, logistic_fit
from cardwatch.llm.storage import materialize, read, written

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 40_000


def text_measures(text: Column) -> Column:
    """An array of measures of a text, each between 0 and about 10; all 0 for an empty text."""
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, r"\s+"), lambda w: w != "")

    # The arrays are bound as lambda values so that each text is split once.
    def measure(parts: Column) -> Column:
        words = parts["words"]
        count, size = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(whole), F.lit(1))
        share = lambda pattern: (F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))) / size
        return F.array(
            F.log1p(count.cast("double")),
            10.0 * F.size(F.array_distinct(words)) / count,
            10.0 * share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]+"),
            10.0 * share(r"\p{N}+"),
            10.0 * share(r"\p{Lu}+"),
            10.0 * F.size(F.filter(words, lambda w: w.rlike(r"[^\p{L}\p{N}.,;:!?'\"()-]$"))) / count,
            F.least(size / count, F.lit(30.0)) / 3,
            F.log1p(10.0 * (F.regexp_count(whole, F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)"))) / count),
        )

    return F.get(F.transform(F.array(F.struct(words.alias("words"))), measure), F.lit(0))


MEASURES = 8


def logit(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def shrunk_shares(groups: DataFrame, keys: list[str], prior: str) -> DataFrame:
    """Posterior share of good documents per group, drawn towards its column `prior`.

    `groups` has `good` (a sum of chances) and `docs`. The weight of the prior
    in documents follows from how much groups differ beyond chance, over all
    groups together.
    """
    share, centre = F.col("good") / F.col("docs"), F.col(prior)
    moments = groups.agg(
        F.sum(F.col("docs") * (share - centre) ** 2).alias("spread"), F.sum("docs").alias("docs"),
        F.count("*").alias("groups"), F.avg(centre * (1 - centre)).alias("chance"),
    ).first()
    weight = 100.0
    if moments["docs"]:
        # Groups that chance alone explains have a spread of `chance` each.
        beyond = (moments["spread"] - moments["groups"] * moments["chance"]) / moments["docs"]
        weight = float(np.clip(moments["chance"] / max(beyond, 1e-6) - 1, 2.0, 10_000.0))
    return groups.select(*keys, ((F.col("good") + weight * centre) / (F.col("docs") + weight)).alias("posterior"))


def score_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
    section: str = "lang", label: str = "quality", sample: int = SAMPLE,
) -> DataFrame:
    """Return doc_id, site, section, evidence, posterior (of the section) and score for every row.

    `score` is the chance that the document is good. The classifier is fitted
    on at most `sample` labelled documents; everything else covers all rows. A
    null site or section is a group of its own. Null and empty texts are
    judged like any other. Without labels of both kinds every document scores 1.
    """
    rows = docs.select(
        docs[doc_id].cast("long").alias("doc_id"), docs[site].alias("site"), docs[section].alias("section"),
        text_measures(docs[text]).alias("measures"),
    )
    rows = materialize(rows)
    known = labelled_sample(labels, doc_id, label, sample)
    fit_on = rows.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("measures", "label").toPandas()
    if fit_on["label"].nunique() < 2:
        return rows.select("doc_id", "site", "section", F.lit(0.0).alias("evidence"), F.lit(1.0).alias("posterior"), F.lit(1.0).alias("score"))
    x, y = np.array(fit_on["measures"].tolist()), fit_on["label"].to_numpy()
    # Squares let a measure be bad at both ends.
    centre, width = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
    scaled = (x - centre) / width
    fit = logistic_fit(np.column_stack([scaled, np.clip(scaled**2, 0, 25)]), y, np.ones(len(y)))
    share = float(np.clip(y.mean(), 0.001, 0.999))

    verdict = F.lit(float(fit[-1]))
    for i in range(MEASURES):
        one = (F.col("measures")[i] - float(centre[i])) / float(width[i])
        verdict += one * float(fit[i]) + F.least(one * one, F.lit(25.0)) * float(fit[MEASURES + i])
    verdict = F.greatest(F.least(verdict, F.lit(15.0)), F.lit(-15.0))
    judged = rows.select("doc_id", "site", "section", verdict.alias("verdict"))

    sections = written(
        judged.groupBy("site", "section").agg(F.sum(1 / (1 + F.exp(-F.col("verdict")))).alias("good"), F.count("*").alias("docs")),
        "sections",
    )
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("docs").alias("docs"))
    overall = sections.agg(F.sum("good") / F.sum("docs")).first()[0]
    overall = float(np.clip(share if overall is None else overall, 0.001, 0.999))
    by_site = shrunk_shares(sites.withColumn("all", F.lit(overall)), ["site"], "all")
    by_site = by_site.select(F.col("site").alias("of"), F.col("posterior").alias("site_posterior"))
    nested = sections.join(by_site, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    posterior = written(shrunk_shares(nested, ["site", "section"], "site_posterior"), "section-posteriors")
    posterior = posterior.select(F.col("site").alias("at"), F.col("section").alias("part"), "posterior")

    evidence = F.col("verdict") - float(np.log(share / (1 - share)))
    chance = 1 / (1 + F.exp(-(evidence + logit(F.greatest(F.least("posterior", F.lit(0.999)), F.lit(0.001))))))
    return judged.join(
        posterior, F.col("site").eqNullSafe(F.col("at")) & F.col("section").eqNullSafe(F.col("part")), "left"
    ).select("doc_id", "site", "section", evidence.alias("evidence"), "posterior", chance.alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", least: float = 0.5, **options) -> DataFrame:
    """Drop the documents whose chance to be good is under `least`.

    Rows with a null id stay; rows that repeat an id go if any of them is bad.
    """
    bad = score_quality(docs, labels, doc_id, **options).where(F.col("score") < least)
    bad = written(bad.select(F.col("doc_id").alias("rejected")).distinct(), "rejected")
    return docs.join(bad, docs[doc_id] == bad["rejected"], "left_anti")


def quality_by_document(spark, folder: str) -> DataFrame:
    """Quality of every document, and whether it is kept."""
    scored = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.withColumn("kept", F.col("score") >= 0.5)
