"""Surrogates for personal data in texts.

E-mail and IP addresses, phone and card numbers, secrets, and persons named with a title are
found by pattern and replaced by invented ones of the same type and format.  Replacements
depend only on a secret key and the entity, so an entity has the same one wherever it occurs.

* Numbers go through a keyed permutation of all numbers of their length (a Feistel network),
  so two numbers never share a replacement.  Punctuation, country code and a valid card's
  check digit are kept valid.
* Persons keep title, gender and script.  The whole run of name words after a title is replaced,
  initials and particles included; its last word is the surname.  Surnames and first names have a
  replacement each, so all people of one surname share the new one.  Where a text names a person
  with a title, each further mention of the surname or a first name in that text is replaced too.
* ``collisions`` then compares all distinct entities and name words of the corpus: where two would share a
  replacement, or one equals a real entity, the later one gets another draw.  A first name is drawn per
  gender of the title, so after "Dr" it may differ from that after "Mr".

Everything is a column expression.  Null texts stay null, and texts without entities are
returned as they are.  Repeated rows are treated alike; an empty table stays empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.llm.common import documents, saved

MALE = ["Mr", "Herr", "Señor", "Sr", "Monsieur", "господин"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "госпожа"]
NEUTRAL = ["Dr", "Prof"]
#: (script, gender) -> first names to draw from
FIRST_NAMES = {
    ("latin", "m"): "Adam Bruno Carl Daniel Emil Felix Hugo Ivan Jonas Leo Martin Noel Oscar Paul Robert Simon Tom Victor".split(),
    ("latin", "f"): "Alice Berta Clara Diana Emma Flora Helen Irene Julia Laura Maria Nora Olivia Paula Rosa Sara Tina Vera".split(),
    ("latin", "n"): "Alex Andrea Charlie Dominique Kim Lou Robin Sacha".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Иван Макар Олег Пётр Роман Фёдор".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Зоя Ирина Мария Нина Ольга Полина Тамара".split(),
    ("cyrillic", "n"): "Саша Женя Валя Шура".split(),
}
#: last letter of an invented first name
ENDINGS = {"latin": {"m": "n", "f": "a", "n": "i"}, "cyrillic": {"m": "н", "f": "на", "n": "ни"}}
SYLLABLES = {"latin": [a + b for a in "bdfgklmnprstvz" for b in "aeiou"],
             "cyrillic": [a + b for a in "бвгдклмнпрст" for b in "аеиоу"]}

TITLES = r"(?:(?:" + "|".join(MALE + FEMALE + NEUTRAL) + r")\.? )+"
NAME = r"\p{Lu}(?:[\p{L}-]|['’](?!s(?!\p{L})))+"
PARTICLE = r"(?:(?:van|von|vom|der|den|de|del|della|di|da|das|do|dos|du|des|la|las|los|le|ten|ter|zu|zum|zur|af|av|bin|ibn|al|el|y|e) |[dl]['’])"
#: a name word with the particles and initials before it
NAME_PART = r"(?:" + PARTICLE + r"|\p{Lu}(?:\. ?| ))*+" + NAME
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9](?:[A-Za-z0-9-]*\.)+[A-Za-z]{2,24}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{32,}+|AKIA[0-9A-Z]{16})(?![0-9A-Za-z])"
              r"|(?<=(?:password|passwd|secret|token|api_key)[=:])[\w/+.-]{6,}+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?!\d)",
    "identity": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
             r"|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}[-.]\d{3}[-.]\d{4}(?!\d)"
             r"|(?<![\w.-])[2-9]\d{2} [2-9]\d{2} \d{4}(?![\w-])",
    "person": r"(?<!\p{L})" + TITLES + NAME_PART + r"(?: " + NAME_PART + r")*",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
TITLE_START = "".join(sorted({t[0] for t in MALE + FEMALE + NEUTRAL}))
#: what every text with an entity holds; tested first, as most texts have none
HINT = (r"[0-9@]|(?:password|passwd|secret|token|api_key)[=:]|[" + TITLE_START + r"](?<!\p{L}.)(?:"
        + "|".join(t[1:] for t in MALE + FEMALE + NEUTRAL) + r")\.? " + PARTICLE + r"*\p{Lu}")


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _number(*parts: Column) -> Column:
    """60 bits of the digest of the parts."""
    digest = F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _permute(left: Column, right: Column, n_left: Column, n_right: Column, key: Column) -> Column:
    """Keyed permutation of the pairs (left < n_left, right < n_right), as a struct ``l``, ``r``."""
    step = lambda acc, i: _let(
        F.pmod(acc["l"] + F.pmod(_number(key, i, acc["r"]), n_left), n_left),
        lambda l: F.struct(l.alias("l"), F.pmod(acc["r"] + F.pmod(_number(key, -i, l), n_right), n_right).alias("r")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(4)), F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), step)


def _digits(text: Column, key: Column) -> Column:
    """Permute digit strings of up to 36 digits among those of the same length."""
    a, b = F.floor(F.length(text) / 2).cast("int"), F.ceil(F.length(text) / 2).cast("int")
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = _permute(F.coalesce(F.left(text, a).try_cast("long"), F.lit(0).cast("long")), F.right(text, b).cast("long"),
                    size(a), size(b), F.concat_ws("|", key, F.length(text)))
    return _let(pair, lambda p: F.concat(F.when(a > 0, F.lpad(p["l"].cast("string"), a, "0")).otherwise(""),
                                         F.lpad(p["r"].cast("string"), b, "0")))


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    put = lambda acc, c: F.when(c.between("0", "9"), F.struct(
        F.concat(acc["s"], F.substr(digits, acc["i"], F.lit(1))).alias("s"), (acc["i"] + 1).alias("i"))).otherwise(
        F.struct(F.concat(acc["s"], c).alias("s"), acc["i"].alias("i")))
    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("s"), F.lit(1).alias("i")), put)["s"]


def _word(number: Column, script: str, syllables: int) -> Column:
    """A pronounceable word that spells ``number``."""
    table = F.array(*[F.lit(x) for x in SYLLABLES[script]])
    n = len(SYLLABLES[script])
    return F.concat(*[F.get(table, F.pmod(F.floor(number / F.lit(n ** i)), F.lit(n)).cast("int")) for i in range(syllables)])


def _email(m: Column, key: Column) -> Column:
    user, host = F.substring_index(F.lower(m), "@", 1), F.substring_index(F.lower(m), "@", -1)
    return F.concat(_word(_number(key, F.lit("user"), user, host), "latin", 5), F.lit("."),
                    F.pmod(_number(key, F.lit("number"), user, host), F.lit(90)) + 10, F.lit("@"),
                    _word(_number(key, F.lit("host"), host), "latin", 5), F.lit(".example."), F.substring_index(host, ".", -1))


def _ip(m: Column, key: Column) -> Column:
    octet = lambda i: F.split(m, r"\.")[i].cast("long")
    two = F.lit(65536).cast("long")
    pair = _permute(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), two, two, key)
    return _let(pair, lambda p: F.concat_ws(".", *[x.cast("int") for v in (p["l"], p["r"]) for x in (F.floor(v / 256), v % 256)]))


def _card(m: Column, key: Column) -> Column:
    digits = F.regexp_replace(m, "[^0-9]", "")
    n = F.length(digits)
    body = F.concat(F.left(digits, F.lit(1)), _digits(F.substr(digits, F.lit(2), n - 2), key))
    checked = _let(body, lambda b: F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d)),
                                                  lambda x: F.call_function("luhn_check", x)), F.lit(0)))
    plain = F.concat(F.left(digits, F.lit(1)), _digits(F.substr(digits, F.lit(2)), key))
    return _let(F.when(F.call_function("luhn_check", digits), checked).otherwise(plain), lambda d: _refill(m, d))


def _phone(m: Column, key: Column) -> Column:
    code = F.regexp_extract(m, r"^\+\d{1,3}(?=\D)", 0)
    rest = F.substr(m, F.length(code) + 1)
    return F.concat(code, _let(_digits(F.regexp_replace(rest, "[^0-9]", ""), key), lambda d: _refill(rest, d)))


def _secret(m: Column, key: Column) -> Column:
    blocks = F.sequence(F.lit(0), F.floor(F.length(m) / 64).cast("int"))
    digests = _let(F.sha2(F.concat_ws("|", key, m), 256), lambda seed: F.array_join(
        F.transform(blocks, lambda i: F.sha2(F.concat_ws("|", key, i.cast("string"), seed), 256)), ""))
    stream = F.concat(F.regexp_extract(m, "^AKIA", 0), digests)
    return F.left(F.when(m == F.upper(m), F.upper(stream)).otherwise(stream), F.length(m))


def _title(m: Column) -> Column:
    """All titles before a name, with the space after them."""
    return F.regexp_extract(m, "^" + TITLES, 0)


def _names(m: Column) -> Column:
    """Given names, initials and, last, the surname of a person, without title and particles."""
    plain = F.regexp_replace(F.substr(m, F.length(_title(m)) + 1), r"(?<![^ .])" + PARTICLE, "")
    return F.filter(F.split(plain, r" |(?<=\.)"), lambda x: x != "")


def _gender(m: Column) -> Column:
    titles = F.split(F.regexp_replace(_title(m), r"\.", ""), " ")
    of = lambda words: F.arrays_overlap(titles, F.array(*[F.lit(x) for x in words]))
    return F.when(of(MALE), "m").when(of(FEMALE), "f").otherwise("n")


def _name_words(m: Column) -> Column:
    """Name words of a person as structs ``type``, ``word``; the first one is the surname, the second the given name used."""
    def typed(names: Column) -> Column:
        given = F.slice(names, F.lit(1), F.size(names) - 1)
        words = F.filter(given, lambda x: x.rlike(r"^.[^.]"))
        initials = F.when((F.size(words) == 0) & (F.size(given) > 0), F.array(F.array_join(given, ""))).otherwise(words)
        first = F.concat(F.lit("first-"), _gender(m))
        return F.concat(F.array(F.struct(F.lit("last").alias("type"), F.element_at(names, -1).alias("word"))),
                        F.transform(initials, lambda x: F.struct(first.alias("type"), x.alias("word"))))
    return _let(_names(m), typed)


def _name(word: Column, kind: Column, key: Column, draw: Column) -> Column:
    """Another surname or first name; first names beyond the listed ones are invented, with an ending for the gender."""
    number = _number(key, draw, kind, F.lower(word))

    def build(script: str) -> Column:
        listed = lambda g: F.get(F.array(*[F.lit(x) for x in FIRST_NAMES[script, g]]),
                                 F.pmod(number, F.lit(len(FIRST_NAMES[script, g]))).cast("int"))
        pick = lambda options: F.when(kind == "first-m", options["m"]).when(kind == "first-f", options["f"]).otherwise(options["n"])
        ending = pick({g: F.lit(x) for g, x in ENDINGS[script].items()})
        return (F.when(kind == "last", F.initcap(_word(number, script, 4)))
                .when(draw == 0, pick({g: listed(g) for g in "mfn"}))
                .otherwise(F.initcap(F.concat(_word(number, script, 3), ending))))

    made = F.when(word.rlike(r"\p{IsCyrillic}"), build("cyrillic")).otherwise(build("latin"))
    return _let(made, lambda x: F.when(word.rlike(r"^\p{Lu}{2,}$"), F.upper(x)).otherwise(x))


MAKERS = {"email": _email, "secret": _secret, "ip": _ip, "card": _card, "identity": _phone, "phone": _phone}


def kind(m: Column) -> Column:
    """Type of a found entity; a value found only by the word before it is a secret."""
    return reduce(lambda c, k: c.when(m.rlike(f"^(?:{PATTERNS[k]})$"), F.lit(k)), list(PATTERNS)[1:],
                  F.when(m.rlike(f"^(?:{PATTERNS['email']})$"), F.lit("email"))).otherwise(F.lit("secret"))


def identity(kind: Column, m: Column) -> Column:
    """What is the same in all spellings: letter case of names and addresses, punctuation of numbers do not count."""
    return F.when(kind.isin("card", "identity", "phone"), F.regexp_replace(m, "[^0-9]", "")).when(
        kind.isin("secret", "ip"), m).otherwise(F.lower(m))


def _made(m: Column, kind: Column, key: str, draw: Column) -> Column:
    """The replacement of one entity or name word; another ``draw`` gives another one."""
    own = F.concat_ws("|", F.lit(key), draw)
    return reduce(lambda c, name: c.when(kind == name, MAKERS[name](m, own)), list(MAKERS)[1:],
                  F.when(kind == "email", _email(m, own))).otherwise(_name(m, kind, F.lit(key), draw))


def _parts(m: Column) -> Column:
    """An entity as structs ``type``, ``word`` that are replaced on their own: the name words of a person, else itself."""
    return _let(kind(m), lambda k: F.when(k == "person", _name_words(m)).otherwise(
        F.array(F.struct(k.alias("type"), m.alias("word")))))


def _label(part: Column) -> Column:
    return F.concat(part["type"], F.lit(":"), identity(part["type"], part["word"]))


def surrogate(m: Column, key: str, people: Column, draws: Column) -> Column:
    """The replacement of ``m``, found in a text with the name words ``people``; ``draws`` maps labels to other draws."""
    make = lambda part: _let(F.coalesce(F.try_element_at(draws, _label(part)), F.lit(0)),
                             lambda draw: _made(part["word"], part["type"], key, draw))
    known = F.get(F.filter(people, lambda p: F.lower(p["word"]) == F.lower(m)), F.lit(0))
    parts = F.when(known.isNotNull(), F.array(F.struct(known["type"].alias("type"), m.alias("word")))).otherwise(_parts(m))
    # a person is written as title, one first name, surname
    whole = lambda made: F.concat(F.when(known.isNull(), _title(m)).otherwise(""), F.when(
        F.size(made) > 1, F.concat(made[1], F.lit(" "))).otherwise(""), made[0])
    return _let(F.transform(F.slice(parts, 1, 2), make), whole)


def found(text: str) -> Column:
    """All entities of a text, in order, repeats included; further mentions of names are not among them."""
    return F.when(F.col(text).rlike(HINT), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def _people(entities: Column) -> Column:
    """Name words of all persons among the entities of a text."""
    return F.flatten(F.transform(F.filter(entities, lambda m: m.rlike("^" + TITLES)), _name_words))


def _with_mentions(people: Column) -> Column:
    """The pattern of all entities, and of the ``people`` named in a text wherever they are mentioned again."""
    words = F.filter(F.transform(people, lambda p: p["word"]), lambda w: ~F.contains(w, F.lit(".")))
    forms = F.array_distinct(F.concat(words, F.transform(words, lambda w: F.upper(w))))
    longest = F.transform(F.sort_array(F.transform(forms, lambda w: F.struct(-F.length(w), w.alias("w")))), lambda x: x["w"])
    return F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join(longest, "|"), F.lit(r")(?!\p{L})"))


def collisions(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Entities and name words that need another draw, as ``label``, ``draw``."""
    entities = (docs.select(F.explode(found(text)).alias("entity")).distinct()
                .select(F.explode(_parts(F.col("entity"))).alias("part")).select("part.type", "part.word")
                .withColumn("same", identity(F.col("type"), F.col("word")))
                .groupBy("type", "same").agg(F.min("word").alias("word")))
    entities = saved(entities, "entities")
    draws = entities.withColumn("draw", F.lit(0))
    real = entities.select("type", F.col("same").alias("made"), F.lit(True).alias("real"))
    while True:
        named = draws.withColumn("made", identity(F.col("type"), _made(F.col("word"), F.col("type"), key, F.col("draw"))))
        turn = F.row_number().over(Window.partitionBy("type", "made").orderBy("draw", "same"))
        clash = saved(named.withColumn("turn", turn).join(real, ["type", "made"], "left").where("turn > 1 or real")
                      .select("type", "same", (F.col("draw") + 1).alias("next")), "entity-clashes")
        if clash.isEmpty():
            return saved(draws.where("draw > 0").select(
                F.concat_ws(":", "type", "same").alias("label"), "draw"), "entity-draws")
        draws = saved(draws.join(clash, ["type", "same"], "left").withColumn(
            "draw", F.coalesce("next", "draw")).drop("next"), "entity-draws")


def _with_draws(docs: DataFrame, draws: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``__draws``: a map of the other draws that a text needs, null where it needs none."""
    if draws.isEmpty():
        return docs.withColumn("__draws", F.lit(None).cast("map<string,int>"))
    labels = F.flatten(F.transform(found(text), lambda m: F.transform(_parts(m), _label)))
    needed = (docs.select(F.xxhash64(text).alias("__text"), F.explode(labels).alias("label")).distinct().join(draws, "label")
              .groupBy("__text").agg(F.map_from_entries(F.collect_set(F.struct("label", "draw"))).alias("__draws")))
    needed = saved(needed, "text-draws")
    return docs.withColumn("__text", F.xxhash64(text)).join(needed, "__text", "left").drop("__text")


def anonymize(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``; ``count`` names an added column with the number replaced."""
    rows = (_with_draws(docs, collisions(docs, key, text), text)
            .withColumn("__found", found(text)).withColumn("__people", _people(F.col("__found"))))
    named = F.size("__people") > 0
    rows = rows.withColumn("__pattern", F.when(named, _with_mentions(F.col("__people"))).otherwise(F.lit(ANY))).withColumn(
        "__found", F.when(named, F.regexp_extract_all(F.col(text), F.col("__pattern"), F.lit(0))).otherwise(F.col("__found")))
    made = F.transform("__found", lambda m: surrogate(m, key, F.col("__people"), F.col("__draws")))
    replaced = F.when(F.size("__found") > 0, F.array_join(F.zip_with(
        F.split(F.col(text), F.col("__pattern")), made, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(F.col(text))
    if count:
        rows = rows.withColumn(count, F.size("__found").cast("long"))
    return rows.withColumn(text, replaced).select(*docs.columns, *([count] if count else []))


def anonymized_documents(spark: SparkSession, base: str, key: str = "surrogates-1") -> DataFrame:
    """Every document's text with surrogates in place of personal data, and how many were placed.

    Give a ``key`` of your own and keep it secret: whoever knows it can test guesses.
    """
    docs = documents(spark, base).select("doc_id", "lang", "source", "text")
    return anonymize(docs, key, count="n_entities")
