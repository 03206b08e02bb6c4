"""Long lines of prose in scripts with their own sentence marks."""

from __future__ import annotations

import random

from dashcart.llm import line_quality


def test_prose_with_other_sentence_marks_is_kept(spark):
    # Random word sequences made up for the test, in Hindi, Urdu, Amharic and Thai; the last text has commas only.
    rng = random.Random(13)
    stock = {"\u0964": "नदी सुबह बाज़ार किताब शहर पानी रास्ता बगीचा खिड़की लोग", "\u06d4": "دریا صبح بازار کتاب شہر پانی راستہ باغ کھڑکی لوگ",
             "\u1362": "ወንዝ ጠዋት ገበያ መጽሐፍ ከተማ ውሃ መንገድ አትክልት መስኮት ሰዎች", "": "แม่น้ำ ตอนเช้า ตลาด หนังสือ เมือง น้ำ ถนน สวน หน้าต่าง ผู้คน",
             ",": "river morning market book city water road garden window people"}
    texts = [" ".join(rng.choice(words.split()) + (mark if k % 9 == 8 else "") for k in range(160)) for mark, words in stock.items()]
    assert all(len(t) >= 400 for t in texts)
    out = line_quality.score_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["lost_share"] == 0 for r in out} == {0: True, 1: True, 2: True, 3: True, 4: False}
