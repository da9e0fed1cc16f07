"""Replacing private data by surrogates of the same kind.

Every value is mapped by a keyed permutation of the values that look like it: digits
stay digits, vowels stay vowels of the same script and case, punctuation stays, card and
bank account numbers keep their checksums' state, a given name becomes another of the same
gender and script. Spellings of one value, such as a phone number with and without its
country code or a name in capitals, get spellings of one surrogate. A permutation never maps two values to one, so distinct people stay distinct
and the same value gets the same surrogate in every document, without any table of
values; ``surrogate_clashes`` checks this over a whole corpus. Whoever has the key can
tell which surrogate belongs to a value, so keep it secret.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.sources.tables import table_path

#: Characters that stand for each other, in lower case: digits, then vowels and consonants by script.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäöü", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ", "اوي", "بتثجحخدذرزسشصضطظعغفقكلمنه")
#: Given names that stand for each other, by gender and script; no name is in two groups. Words and places that are names too, such as Will or Sydney, aren't here.
GIVEN_NAMES = tuple(
    tuple(names.split())
    for names in (
        "James John Robert Michael David Thomas Daniel Peter Paul Mark Hans Pierre Carlos Juan Luis William Richard Joseph Charles Christopher Matthew Anthony Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Noah Ethan Jeremy Walter Keith Roger Terry Sean Gerald Carl Harold Dylan Arthur Lawrence Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Albert Eugene Russell Vincent Philip Bobby Liam Oliver Lucas Mason Elijah Owen Theo Leo Oscar Harry Charlie Alfie Simon Martin Ian Colin Graham Nigel Stuart Neil Jean Jacques Michel Philippe Alain Bernard Louis Nicolas Laurent Olivier Julien Antoine François Guillaume Mathieu Étienne René André Marcel Hugo Jürgen Klaus Wolfgang Stefan Andreas Uwe Bernd Dieter Günter Heinz Karl Werner Horst Manfred Helmut Gerhard Matthias Sebastian Tobias Florian Felix Jonas Lukas Maximilian Moritz Fritz Otto Ludwig Friedrich José Antonio Manuel Francisco Javier Miguel Rafael Pedro Ángel Alejandro Fernando Sergio Pablo Jorge Alberto Diego Álvaro Raúl Enrique Ramón Vicente Andrés Joaquín Santiago Eduardo Roberto Jaime Ignacio Ricardo Mateo Marco Giovanni Giuseppe Luca Francesco Lorenzo Paolo Matteo João Paulo Lars Erik Sven Anders Nils Johan Jan Piotr Tomasz Krzysztof Ivan Dmitri Sergei Vladimir Mohammed Muhammad Mohamed Ahmed Ali Omar Hassan Hussein Ibrahim Yusuf Khalid Raj Rahul Amit Arjun Vijay Sanjay Ravi Suresh Hiroshi Takashi Kenji Wei Ming Jun Kwame Kofi Chinedu",
        "Mary Anna Emma Sarah Laura Julia Maria Claire Sophie Carmen Petra Ingrid Lucia Elena Alice Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine Christine Debra Rachel Carolyn Janet Catherine Heather Diane Ruth Julie Olivia Joyce Kelly Lauren Christina Joan Evelyn Judith Megan Andrea Cheryl Hannah Jacqueline Martha Gloria Teresa Ann Sara Madison Frances Kathryn Janice Abigail Sophia Judy Isabella Denise Amber Doris Marilyn Danielle Beverly Theresa Diana Brittany Natalie Kayla Alexis Lori Ava Mia Amelia Charlotte Harper Ella Chloe Zoe Lily Ellie Isla Freya Fiona Gillian Nicola Helen Jane Anne Marie Nathalie Isabelle Sylvie Françoise Monique Valérie Sandrine Céline Camille Léa Manon Inès Chloé Zoé Hélène Élodie Aurélie Amélie Juliette Margaux Brigitte Ursula Monika Sabine Renate Helga Karin Gisela Heike Susanne Katrin Anja Claudia Birgit Stefanie Katharina Lena Lea Leonie Hanna Greta Frieda Heidi Jutta Silke Ulrike María Ana Isabel Pilar Dolores Josefa Cristina Marta Mercedes Rosa Paula Raquel Lucía Sofía Inés Beatriz Silvia Rocío Alba Irene Nuria Valentina Camila Gabriela Daniela Alejandra Fernanda Giulia Chiara Francesca Alessia Sofia Martina Astrid Kirsten Sigrid Agnieszka Katarzyna Małgorzata Olga Natasha Svetlana Tatiana Irina Fatima Aisha Khadija Zainab Layla Leila Mariam Priya Anjali Deepa Sunita Kavita Lakshmi Yuki Sakura Keiko Mei Ling Amara Ngozi",
        "Иван Пётр Алексей Сергей Дмитрий Николай Андрей Александр Михаил Владимир Павел Максим Роман Евгений Виктор Юрий Олег Игорь Антон Денис Артём Илья Константин Борис Григорий Василий Фёдор Степан Кирилл Никита Егор Матвей Тимур Руслан Вадим Леонид",
        "Анна Мария Елена Ольга Наталья Татьяна Ирина Екатерина Светлана Анастасия Юлия Марина Людмила Галина Дарья Ксения Алина Виктория Полина Валентина Софья Алиса Евгения Оксана Лариса Нина Тамара Зоя Маргарита Варвара Кристина Яна Лидия Раиса",
        "Γιώργος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Βασίλης Χρήστος Μιχάλης Αλέξανδρος Αντώνης Σπύρος Θανάσης Στέλιος Ανδρέας Πέτρος",
        "Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Ιωάννα Άννα Ειρήνη Αναστασία Δέσποινα Χριστίνα",
        "محمد أحمد محمود مصطفى إبراهيم يوسف عمر حسن حسين خالد علي سعيد طارق ياسر",
        "فاطمة عائشة مريم زينب خديجة ليلى سارة هدى سلمى نادية ياسمين",
    )
)
_GROUP = {name.lower(): (names, i) for names in GIVEN_NAMES for i, name in enumerate(names)}
#: Chinese surnames, and characters that given names of men and of women often have.
HAN_SURNAMES = "王李张刘陈杨赵黄周吴徐孙胡朱高林何郭马罗梁宋郑谢韩唐冯于董萧程曹袁邓许傅沈曾彭吕"
HAN_GIVEN = ("伟强磊军勇杰涛超刚辉健俊峰斌浩鹏", "芳娜敏静秀丽艳娟霞燕玲莉婷雪梅倩")
_TITLES = r"Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|господин|госпожа"

_UPPER, _LOWER = "A-ZÀ-ÖØ-ÞŁŚŻА-ЯЁΑ-ΩΆΈΉΊΌΎΏ", "a-zß-öø-ÿąćęłńśźżа-яёα-ωάέήίόύώ"
#: A capitalised word; O'Brien, McDonald and Smith-Jones are one each.
_CAPITAL = rf"[{_UPPER}](?:['’-]?[{_UPPER}]?[{_LOWER}]++)++"
#: What stands between a given name and a surname: an initial, a particle or a patronymic.
_BETWEEN = rf"[{_UPPER}]\.|van|von|der|den|de|del|della|di|da|dos|la|le|bin|ibn|al|el|{_CAPITAL}(?<=вич|вна)"
_CAPITALS = re.compile(rf"(?<![\w'’-]){_CAPITAL}(?: +(?:{_BETWEEN}|{_CAPITAL})(?!\w))+")
#: Two to four words in capitals; longer rows of them are headings.
_ALL_CAPITALS = re.compile(rf"[{_UPPER}](?<![\w'’-].)(?<![{_UPPER}] .)[{_UPPER}]+(?:-[{_UPPER}]+)?(?: (?:[{_UPPER}]\.|[{_UPPER}][{_UPPER}'’-]*[{_UPPER}])){{1,3}}(?![\w'’-]| [{_UPPER}]{{2}})")
#: Words that don't follow a given name in capitals.
_NOT_SURNAMES = frozenset("THE OF AND OR ALL TO IN ON AT FOR IS AS BY WITH YOUR THIS THAT ALERT".split())
#: An Arabic given name before another or before a family name with an article.
_ARABIC = re.compile(rf"(?<!\w)(?:{(arabic := '|'.join(n for names in GIVEN_NAMES for n in names if n >= '؀'))})(?: (?:{arabic}))*(?: (?:{arabic}|ال\w{{3,}}))(?!\w)")
#: A Chinese name is one where a word before or after it says so.
_HAN_NAME = rf"[{HAN_SURNAMES}][一-鿿]"
_HAN = re.compile(rf"(?:(?<=我叫)|(?<=名叫)|(?<=姓名[:：])|(?<=名字是)){_HAN_NAME}(?:[一-鿿](?![一-鿿]))?|{_HAN_NAME}[一-鿿]??(?=先生|女士|小姐|教授|医生|老师|经理)")
_ARABIC_OR_HAN = re.compile("[؀-ۿ一-鿿]")
#: Whoever is named after these words is a person, whatever the name.
_INTRODUCED = re.compile(
    r"(?<!\w)(?:[Mm]y name is|[Hh]er name is|[Hh]is name is|(?:[Ff]ull |[Ff]irst |[Ll]ast )?[Nn]ame:|(?:[Kk]ind |[Bb]est )?[Rr]egards,|[Ss]incerely,|[Yy]ours truly,|[Ss]igned by|[Mm]ein Name ist|[Ii]ch heiße"
    rf"|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут)\s+({_CAPITAL}(?: +(?:{_BETWEEN}|{_CAPITAL})(?!\w)){{0,3}})"
)

#: Phone numbers as countries write them: with a country code, with a leading zero, or as in North America.
_PHONES = (
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)",
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,4}(?:[ ./-]?\d{2,4}){2,5}(?!\w)",
    r"(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    r"(?<![\w.+/-])00[1-9]\d{0,2}[ .-]\d{1,4}(?:[ ./-]?\d{2,4}){2,4}(?![\w-])",
    r"(?<![\w.+/-])(?<!\d\d[ .-])0[1-9](?P<two>[ .-])\d\d(?:(?P=two)\d\d){3}(?![\w-]|(?P=two)\d\d(?!\d))",
    r"(?<![\w.+/-])0[1-9]\d{1,3}(?:[ .-]| ?/ ?)(?:\d{3,4}(?:[ .-]\d{2,4}){1,3}|\d{5,8})(?![\w-]|\.\d)",
    r"(?<![\w.+/-])0[1-9] \d{4} \d{4}(?![\w-]|\.\d)",
    r"(?<![\w.+/-])0(?:0[1-9]|[1-9]\d)\d{7,9}(?![\w-]|\.\d)",
    r"(?<![\w.+/-])(?:1[.-])?[2-9]\d\d(?P<three>[.-])\d{3}(?P=three)\d{4}(?![\w-]|\.\d)",
    r"(?<![\w.+/-])(?<!\d )(?:1 )?[2-9]\d\d \d{3}[ -]\d{4}(?![\w-]|[ .]\d)",
)
#: Other numbers are phone numbers after a word that says so; dates aren't.
_NUMBER = re.compile(r"(?<![\w.+/-])(?!\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4})\d(?:[ ./-]?\d){6,14}(?![\w-])")
_PHONE_WORD = re.compile(r"(?<!\w)(?:tele?(?:phone|fon|fax)?|tél(?:éphone)?|tel[eé]fono|(?:mobile|cell|home|work) ?phone|phone|mobile?|móvil|handy|portable|cell|fax|whatsapp|call|тел(?:ефон)?)(?: (?:number|no|nr|is|me at|us at|at))?\W{1,3}$", re.IGNORECASE)
#: How the access keys of common services begin, and what follows.
_KEYS = {"AKIA": r"[0-9A-Z]{16}", "ASIA": r"[0-9A-Z]{16}", "ghp_": r"\w{36}", "gho_": r"\w{36}", "ghs_": r"\w{36}", "github_pat_": r"\w{22,82}", "glpat-": r"[\w-]{20}", "sk-": r"(?=[A-Za-z_-]*\d)[\w-]{20,200}", "sk_live_": r"\w{16,99}", "xoxb-": r"[\w-]{20,99}", "xoxp-": r"[\w-]{20,99}", "AIza": r"[\w-]{35}", "npm_": r"\w{36}", "hf_": r"\w{30,40}"}
PATTERNS = {
    "access_key": re.compile(rf"(?<![\w-])(?:{'|'.join(start + rest for start, rest in _KEYS.items())})(?![\w-])", re.ASCII),
    "email": re.compile(r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}"),
    "secret": re.compile(r"(?<![0-9A-Za-z])(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,128}(?![0-9A-Za-z])"),
    "iban": re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"),
    "address": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|[01]?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|[01]?\d?\d)(?![\w]|\.\d)"),
    "phone": re.compile(rf"(?=[+(0-9])(?:{'|'.join(_PHONES)})"),
    "card": re.compile(r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])"),
    "national_id": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "name": re.compile(rf"(?<!\w)(?:{_TITLES})\.? +(?:{_CAPITAL} +)?{_CAPITAL}"),
}
#: Country calling codes of one and two digits; all others have three.
_CALLING_CODES = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")


def _dialled_first(number: str) -> int:
    """How many digits of a phone number stay: those that a spelling can leave out, and the next."""
    digits = re.sub(r"\D", "", number)
    abroad = 0 if number.startswith("+") else 2
    if abroad == 0 or digits.startswith("00"):
        code = _CALLING_CODES.match(digits, abroad)
        at = code.end() if code else abroad + 3
    else:
        at = int(len(digits) == 11 and digits[0] == "1")
    return at + digits.startswith("0", at) + 1


def _account_check(country: str, account: str) -> int:
    """The check digits of an international bank account number."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


class Surrogates:
    """The permutations of one key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()
        self.cached = lru_cache(1 << 16)(self._surrogate)

    def _draw(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b("\x1f".join(map(str, parts)).encode(), key=self.key, digest_size=8).digest())

    def permuted(self, values: list[int], sizes: list[int], kind: str) -> list[int]:
        """Another list of numbers below ``sizes``; no two lists lead to the same one.

        Each round shifts one half by amounts that depend on the other half only.
        """
        values, half = list(values), len(values) // 2
        for step in range(8):
            moved, fixed = (range(half), range(half, len(values))) if step % 2 else (range(half, len(values)), range(half))
            seed = ",".join(str(values[i]) for i in fixed)
            for i in moved:
                values[i] = (values[i] + self._draw(kind, step, i, sizes, seed)) % sizes[i]
        return values

    def _characters(self, text: str, kind: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
        """Replace each character by one of its alphabet; others stay."""
        places = [(i, a, a.index(c.lower())) for i, c in enumerate(text) for a in alphabets if len(c.lower()) == 1 and c.lower() in a]
        new, out = self.permuted([x for *_, x in places], [len(a) for _, a, _ in places], kind), list(text)
        for (i, alphabet, _), x in zip(places, new, strict=True):
            out[i] = alphabet[x].upper() if text[i] != text[i].lower() else alphabet[x]
        return "".join(out)

    def _word(self, word: str) -> str:
        if found := _GROUP.get(word.lower()):
            new = found[0][self.permuted([found[1]], [len(found[0])], "given")[0]]
            return new.upper() if word.isupper() else new
        if word.startswith("ال"):  # the article stays
            return word[:2] + self._characters(word[2:], "name")
        if "一" <= word[0] <= "鿿":
            return self._characters(word[0], "surname", (HAN_SURNAMES,)) + self._characters(word[1:], "name", _han_alphabets())
        new = self._characters(word, "name")
        while new.lower() in _GROUP:  # a given name belongs to another; walk on to the next free one
            new = self._characters(new, "name")
        return new

    def _digits(self, value: str, kept: int, kind: str) -> str:
        """Replace all digits but the first ``kept``; how they are set apart doesn't matter."""
        places = [i for i, c in enumerate(value) if c.isdigit()][kept:]
        out = list(value)
        for i, x in zip(places, self.permuted([int(value[i]) for i in places], [10] * len(places), kind), strict=True):
            out[i] = str(x)
        return "".join(out)

    def surrogate(self, kind: str, value: str) -> str:
        return self.cached(kind, value)

    def _surrogate(self, kind: str, value: str) -> str:
        if kind == "name":
            return self._word(value)
        if kind == "email":
            name, _, host = value.rpartition("@")
            host, _, top = host.rpartition(".")
            return f"{self._characters(name, 'mailbox')}@{self._characters(host, 'host')}.{top}"
        if kind == "address":
            return ".".join(map(str, self.permuted([int(x) for x in value.split(".")], [256] * 4, kind)))
        if kind == "secret":
            return self._characters(value, kind, ("0123456789abcdef",))
        if kind == "access_key":
            start = max((start for start in _KEYS if value.startswith(start)), key=len)
            return start + self._characters(value[len(start) :], kind, ("0123456789", "abcdefghijklmnopqrstuvwxyz"))
        if kind == "phone":
            return self._digits(value, _dialled_first(value), kind)
        if kind == "iban":
            # Right check digits stay right, and wrong ones stay as wrong as they were.
            country, check, account = value[:2], int(value[2:4]), value[4:]
            new = self._characters(account, kind + country)
            right, now = (_account_check(country, x.replace(" ", "")) for x in (account, new))
            return f"{country}{(check - right + now) % 100:02d}{new}"
        if kind == "card":
            last = max(i for i, c in enumerate(value) if c.isdigit())
            body = self._characters(value[:last], kind)
            off = (int(value[last]) - _check_digit(value[:last])) % 10
            return f"{body}{(_check_digit(body) + off) % 10}"
        return self._characters(value, kind)


@lru_cache(1)
def _han_alphabets() -> tuple[str, ...]:
    """Characters of given names by gender, then all other common characters: the first level of GB 2312."""
    rows = (bytes([row, cell]) for row in range(0xB0, 0xD8) for cell in range(0xA1, 0xFF))
    common = "".join(pair.decode("gb2312", "ignore") for pair in rows)
    return *HAN_GIVEN, common.translate(dict.fromkeys(map(ord, "".join(HAN_GIVEN))))


def _check_digit(number: str) -> int:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def _named(text: str) -> set[str]:
    """The words that name people in a text."""
    words = {w for m in PATTERNS["name"].finditer(text) for w in m[0].split() if not re.fullmatch(rf"(?:{_TITLES})\.?", w)}
    words.update(w for m in _INTRODUCED.finditer(text) for w in m[1].split())
    for match in _CAPITALS.finditer(text):
        given = False
        for word in match[0].split():
            if word.lower() in _GROUP or word.split("-")[0].lower() in _GROUP:
                given = True
            elif re.fullmatch(_BETWEEN, word) is None:
                if given:
                    words.add(word)
                given = False
            if given:
                words.add(word)
    words = {w for w in words if re.fullmatch(_CAPITAL, w)}
    for match in _ALL_CAPITALS.finditer(text):
        first, *others = match[0].split()
        if first.split("-")[0].lower() in _GROUP and not _NOT_SURNAMES.intersection(others):
            words.update(w for w in (first, *others) if not w.endswith("."))
    # The same people in the other way of writing.
    words |= {w.capitalize() for w in words if w.isupper()} | {w.upper() for w in words if len(w) > 3}
    if not text.isascii() and _ARABIC_OR_HAN.search(text):
        words.update(w for m in _ARABIC.finditer(text) for w in m[0].split())
    return {w for w in words if w in text}


def find_private(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each private value, in order; of overlapping ones the first and longest."""
    found = []
    digits = re.search(r"\d", text) is not None
    for kind, pattern in PATTERNS.items():
        if kind == "name":
            # Later mentions by surname alone are the same person.
            for word in _named(text):
                found += [(m.start(), m.end(), kind) for m in re.finditer(rf"(?<!\w){re.escape(word)}(?!\w)", text)]
            if not text.isascii() and _ARABIC_OR_HAN.search(text):
                for word in {m[0] for m in _HAN.finditer(text)}:
                    found += [(m.start(), m.end(), kind) for m in re.finditer(word, text)]
        elif kind == "access_key":
            if any(start in text for start in _KEYS):
                found += [(m.start(), m.end(), kind) for m in pattern.finditer(text)]
        elif "@" in text if kind == "email" else digits:
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text)]
    if digits:
        phones = PATTERNS["phone"]
        found += [(m.start(), m.end(), "phone") for m in _NUMBER.finditer(text) if _PHONE_WORD.search(text[max(m.start() - 25, 0) : m.start()]) and not phones.match(text, m.start())]
    out, end = [], 0
    for start, stop, kind in sorted(found, key=lambda m: (m[0], -m[1])):
        if start >= end:
            out.append((start, stop, kind))
            end = stop
    return out


def replace_private(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the private values in its texts replaced; all columns and rows stay.

    Missing texts stay missing. The same key gives the same surrogates in every run.
    """

    def run(batches):
        surrogates = Surrogates(key.encode())
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [text and _replaced(text, surrogates) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def _replaced(text: str, surrogates: Surrogates) -> str:
    parts, end = [], 0
    for start, stop, kind in find_private(text):
        parts += [text[end:start], surrogates.surrogate(kind, text[start:stop])]
        end = stop
    return "".join([*parts, text[end:]]) if parts else text


def private_values(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The private values found: the id, ``kind``, ``value`` and ``surrogate``, one row for each place."""

    def run(batches):
        surrogates = Surrogates(key.encode())
        for batch in batches:
            rows = [(i, kind, text[a:b]) for i, text in enumerate(batch.column(1).to_pylist()) for a, b, kind in find_private(text or "")]
            columns = [batch.column(0).take(pa.array([i for i, *_ in rows], pa.int64()))]
            columns += [pa.array(x, pa.string()) for x in ([k for _, k, _ in rows], [v for *_, v in rows], [surrogates.surrogate(k, v) for _, k, v in rows])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "kind", "value", "surrogate"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {id_type}, kind string, value string, surrogate string").withColumnRenamed("id", id_col)


def surrogate_clashes(values: DataFrame) -> DataFrame:
    """Surrogates that stand for two values of a kind, of which there should be none.

    Addresses that differ in leading zeros only are one value, and share a surrogate; so are names that differ in case only.
    """
    value = F.when(F.col("kind") == "address", F.regexp_replace("value", r"\b0+(?=\d)", "")).when(F.col("kind") == "name", F.lower("value")).otherwise(F.col("value"))
    pairs = values.withColumn("value", value).groupBy("kind", "surrogate").agg(F.min("value").alias("value"), F.max("value").alias("other"))
    return pairs.filter("value != other")


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "change me") -> DataFrame:
    """Every document's ``doc_id`` and ``text`` with private data replaced.

    Fails if two values of the corpus got the same surrogate.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    if clash := surrogate_clashes(private_values(docs, key)).first():
        raise ValueError(f"two values of kind {clash.kind} share a surrogate; choose another key")
    return replace_private(docs, key)
