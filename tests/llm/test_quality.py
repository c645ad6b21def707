"""The quality scorer is fair to languages and scripts, and still rejects junk."""

from __future__ import annotations

from pyspark.sql import functions as F

from resalytics.llm.quality import score_quality

#: The same two sentences in twelve languages and nine scripts.
PROSE = {
    "en": "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and should act towards one another in a spirit of brotherhood.",
    "de": "Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt und sollen einander im Geist der Brüderlichkeit begegnen.",
    "it": "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza e devono agire gli uni verso gli altri in spirito di fratellanza.",
    "pl": "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa.",
    "fi": "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
    "ru": "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.",
    "el": "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης.",
    "ar": "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح الإخاء.",
    "hi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए।",
    "th": "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกันในเกียรติศักดิ์และสิทธิ ต่างมีเหตุผลและมโนธรรม และควรปฏิบัติต่อกันด้วยเจตนารมณ์แห่งภราดรภาพ",
    "zh": "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。",
    "ja": "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。人間は、理性と良心とを授けられており、互いに同胞の精神をもって行動しなければならない。",
}


def test_plain_prose_is_kept_in_every_language(spark, sf01):
    rows = [(-1 - i, " ".join([text] * repeats)) for i, (text, repeats) in enumerate(
        (text, repeats) for text in PROSE.values() for repeats in (1, 4, 12)
    )]
    corpus = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    scored = score_quality(corpus.union(spark.createDataFrame(rows, "doc_id long, text string")))
    kept = F.avg(F.col("kept").cast("int"))
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    by_label = {r.label: r.kept for r in scored.join(labels, "doc_id").groupBy("label").agg(kept.alias("kept")).collect()}
    assert scored.where("doc_id < 0").agg(kept).first()[0] == 1.0
    assert by_label[1] >= 0.99 and by_label[0] <= 0.1
