"""Default training data for the PII tagger: sentence templates filled with synthetic values.

Extend or replace it with labelled sentences from your own corpus to train on other PII kinds and writing styles.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.personal_data import SPANS_SCHEMA
from tillhouse.operators.frames import create_literal_df

# Template syntax: # is a digit, ~ a lowercase word, ^ a capitalised word, ? any punctuation mark,
# {a|b} a random choice and «kind ...» a labelled span.
_PII_TEMPLATES = (
    "{|write to |email: |contact }«email {~|~.~|~.##|~_~|~##|^.^}@{~|~#|~.~|~#.~|~-~}.{com|org|net|de|co.uk}»",
    "{|host |from }«ip {#|##|###}.{#|##|###}.{#|##|###}.{#|##|###}»",
    "{|card |paid with }«card {#### #### #### ####|####-####-####-####|################|#### ###### #####}»",
    "{|call |phone: }«phone {+# (###) ###-####|+## ## #### ####|+###########|+#-###-###-####}»",
    "{|call |call me at |Tel. |Phone: }«phone {(###) ###-####|###-###-####|###.###.####}»",
    "{call|Tel.|Phone:|mobile|Fax:|phone is|telephone} «phone {##########|#### #######|### ### ####|## ## ## ## ##}»",
    "{Mr.|Mrs.|Ms|Mx.|Dr.|Prof.|Herr|Frau|Madame|Monsieur|Señora} «name {^|^ ^|^ ^-^}»",
    "{my name is|Name:|named|Dear|Sincerely,|Regards,|signed by|contact} «name ^ ^»",
    "{|lives at |Address: |ship to }«address {#|##|###|####} {^|^ ^} {Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Way}»",
    "{|SSN |SSN: |social security number }«national_id ###-##-####»",
    "{born|born on|DOB:|date of birth:|birthday is} «birth_date {####-##-##|##/##/####|##.##.####|#/#/####}»",
)
_NON_PII_TEMPLATES = (
    "{version|Version|release|v.|page|chapter|~|^} {#|#.#|#.#.#|#.##.#|##|###}",
    "{~|^|#.#} {on|on|is|since|Date:|~} {####-##-##|##/##/####|##.##.####|#/#/####}",
    "{order|ISBN|in|no.|~} {####|##:##|####-####|## ^ ####|######|##########|###-#-##-######-#|##-####|~-####}",
    "{$##.##|##%|#,###|#,###,###.##|### ~|## ^ ^|# ^|(####)|# # # #|## ## ##|### ### ###}",
    "{the ^ ^|^ ^ ^ ^ ^|ABC ^ ^ ^|^ of ^|ABC DEF GH IJKL|AB CD-EF #.#|^ ^, ^ #.#}",
    "{dear|name|call|contact|phone|st|way|drive|road|born|security|signed|dr|St.|Dear|St} ~",
    "{~. St ~|^ St St St|~ st st st st st st|the ^ Way|^ ^ Road|ST ST|~ st. ^}",
    '{~ = "#~##~#~###~"|~: ~_~|ABCD#EF##GHI#JKL|https://~.~.org/~/###|www.~.com|@~|~.~|~(~, #)}',
    "{~*** ~&&& ^%%% ~$$$|ABC!! DE!! FGH,!!|~??? ^?? ~?}",
    "{^|^.|^,} " * 11 + "^",
    "^ " * 11 + "^",
)


def generate_training_examples(
    spark: SparkSession, num_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate `num_rows` labelled sentences (text, spans), deterministically for a given `seed`."""
    rng = random.Random(seed)
    return create_literal_df(
        spark,
        f"text string, spans {SPANS_SCHEMA}",
        (_generate_sentence(rng) for _ in range(num_rows)),
    )


def _generate_sentence(rng: random.Random) -> dict:
    def sample_filler() -> list[str]:
        weights = {"~": 8, "~,": 1, "~. ^": 2, "^": 2, "^. ^": 2, "?": 2, "^?": 1}
        return rng.choices(list(weights), list(weights.values()), k=rng.randint(0, 4))

    def fill_placeholder(match: re.Match) -> str:
        word = "".join(
            rng.choices(
                string.ascii_lowercase, k=min(rng.randint(1, 14), rng.randint(1, 14))
            )
        )
        char = rng.choice(
            {"#": string.digits, "?": string.punctuation}.get(
                match[0], string.ascii_uppercase
            )
        )
        return {"~": word, "^": char + word}.get(match[0], char)

    first, second = (
        rng.choice(templates) + "{||||.|,}"
        for templates in rng.sample([_PII_TEMPLATES, _NON_PII_TEMPLATES], 2)
    )
    template = " ".join(
        [
            *sample_filler(),
            first,
            "~",
            *sample_filler(),
            second,
            *rng.choice([[], ["~", *sample_filler()], ["?", *sample_filler()]]),
        ]
    )
    template = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    text, spans = "", []
    for prefix, kind, value in re.findall(
        r"([^«]*)(?:«(\w+) (.*?)»)?", re.sub("[#~^?]", fill_placeholder, template)
    ):
        text += prefix + value
        if kind:
            spans.append(
                {"kind": kind, "start": len(text) - len(value), "end": len(text)}
            )
    return {"text": text, "spans": spans}
