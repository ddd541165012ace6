"""Pluggable model backends and their deterministic offline stand-ins.

A backend is a small picklable object that Spark ships to each task and opens once per
task. Real deployments register their own (a hosted embedding endpoint, a chat model, a
cross-encoder, a PDF library); the stand-ins here are pure functions of their input so that
every pipeline can be checked end to end without a network:

* :class:`HashingEmbedder` - signed feature hashing of terms (Weinberger et al., 2009).
* :class:`StandInChat` - a chat "model" whose reply is a pure function of the request.
* :class:`JaccardScorer` - a pair scorer standing in for a cross-encoder reranker.
* :class:`ContainerExtractor` - reads the plain-text PDF container used by the test corpus.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

import numpy as np

# Terms: maximal runs of Unicode letters and digits ("[^\W_]" is a letter or digit).
TERM_RE = re.compile(r"[^\W_]+")


def terms(text: str | None) -> list[str]:
    """Lower-cased terms of a text; ``None`` has none."""
    if text is None:
        return []
    return [t.lower() for t in TERM_RE.findall(text)]


class ModelError(RuntimeError):
    """A backend failed permanently for a request."""


# --------------------------------------------------------------------------- embedders

#: Terms whose bucket an embedder remembers. Frequent terms come back soon after the memory was emptied.
REMEMBERED_TERMS = 1 << 16


@dataclass
class HashingEmbedder:
    """Signed feature hashing of terms into ``dim`` buckets.

    Each term occurrence adds ``s`` to component ``b``: ``b`` is the first 8 hex digits of
    the term's MD5 modulo ``dim``; ``s`` is +1 when hex digits 9-16 are even, else -1.
    Counts are integers, so dot products are exact in double precision.
    """

    dim: int = 64
    name: str = "hashing-64"
    _cache: dict = field(default_factory=dict, repr=False, compare=False)

    def open(self) -> "HashingEmbedder":
        return self

    def _bucket(self, term: str) -> tuple[int, int]:
        hit = self._cache.get(term)
        if hit is None:
            digest = hashlib.md5(term.encode("utf-8")).hexdigest()
            hit = (int(digest[:8], 16) % self.dim, 1 if int(digest[8:16], 16) % 2 == 0 else -1)
            if len(self._cache) >= REMEMBERED_TERMS:
                self._cache.clear()
            self._cache[term] = hit
        return hit

    def embed_one(self, text: str) -> np.ndarray:
        found = terms(text)
        if not found:
            return np.zeros(self.dim, dtype=np.float32)
        pairs = [self._bucket(t) for t in found]
        idx = np.fromiter((p[0] for p in pairs), dtype=np.int64, count=len(pairs))
        sign = np.fromiter((p[1] for p in pairs), dtype=np.float64, count=len(pairs))
        return np.bincount(idx, weights=sign, minlength=self.dim).astype(np.float32)

    def embed(self, texts: list[str]) -> list[np.ndarray]:
        return [self.embed_one(t) for t in texts]


_EMBEDDERS: dict[str, object] = {"hashing-64": HashingEmbedder(64, "hashing-64")}


def register_embedder(name: str, backend) -> None:
    """Make an embedder (an object with ``name``, ``dim``, ``open()`` and ``embed``) known by name."""
    _EMBEDDERS[name] = backend


def get_embedder(name: str):
    try:
        return _EMBEDDERS[name]
    except KeyError:
        raise ValueError(f"unknown embedding model {name!r}; known: {sorted(_EMBEDDERS)}") from None


DEFAULT_EMBEDDER = "hashing-64"


# --------------------------------------------------------------------------- chat models


# Keyword lists of the offline chat stand-in, per label it may be asked to choose.
LABEL_KEYWORDS = {
    "positive": ["great", "love", "loved", "delicious", "best", "tasty", "fresh", "favourite", "favorite",
                 "worth", "lovely", "recommend", "excellent", "good", "perfect", "happy", "nice"],
    "negative": ["cold", "cracked", "stale", "broken", "sick", "late", "never", "worst", "crushed", "missing",
                 "strange", "damaged", "disappointed", "bad", "expensive", "not", "awful"],
    "neutral": ["okay", "fine", "average", "decent", "nothing", "special", "meh"],
    "quality": ["quality", "stale", "broken", "taste", "tasted", "seal", "sick", "smell", "texture", "crushed"],
    "delivery": ["delivery", "arrive", "arrived", "late", "weeks", "days", "box", "package", "shipping", "colis"],
    "price": ["price", "dollars", "expensive", "cost", "cheap", "value", "twice"],
    "service": ["service", "support", "answered", "email", "phone", "call", "line"],
}

# Words that the offline chat stand-in can translate, by language code.
TRANSLATIONS = {
    "fr": {"the": "le", "a": "un", "is": "est", "was": "était", "and": "et", "not": "pas", "with": "avec", "for": "pour",
           "i": "je", "it": "ce", "my": "mon", "this": "ce", "of": "de", "in": "en", "bread": "pain", "soup": "soupe",
           "coffee": "café", "cookies": "biscuits", "rice": "riz", "month": "mois", "days": "jours", "price": "prix",
           "delivery": "livraison", "customer": "client", "breakfast": "petit-déjeuner", "again": "encore", "good": "bon"},
    "de": {"the": "das", "a": "ein", "is": "ist", "was": "war", "and": "und", "not": "nicht", "with": "mit", "for": "für",
           "i": "ich", "it": "es", "my": "mein", "this": "dieses", "of": "von", "in": "in", "bread": "Brot", "soup": "Suppe",
           "coffee": "Kaffee", "cookies": "Kekse", "rice": "Reis", "month": "Monat", "days": "Tage", "price": "Preis",
           "delivery": "Lieferung", "customer": "Kunde", "breakfast": "Frühstück", "again": "wieder", "good": "gut"},
}

_CHOICE_PATTERNS = [
    re.compile(r"labels: (?P<labels>[^.\n]+)\.", re.IGNORECASE),
    re.compile(r"(?P<labels>positive, neutral,? or negative)", re.IGNORECASE),
]
_SUBJECT = re.compile(r".*(?:Text|Review|Question): (?P<subject>.*)\Z", re.DOTALL)
_EXAMPLE_LABEL = re.compile(r"^Sentiment: (\w+)\s*$", re.MULTILINE)


@dataclass
class StandInChat:
    """Offline chat model: the reply is a deterministic function of the request.

    * Asked to pick one of several labels, it scores each label by the keywords of
      :data:`LABEL_KEYWORDS` (or the label word itself) found in the text and answers the
      best one, ties going to the order the labels were given in.
    * Asked for true or false, it answers ``true`` when delivery keywords appear.
    * Told to say "I do not know" when unsure, it says so: it knows nothing.
    * Asked to translate, it replaces the words of :data:`TRANSLATIONS` and leaves the others.
    * Asked to correct grammar, it applies spacing and capitalisation rules; asked for a
      summary of at most n words, it returns the text's first n words.
    * Otherwise it answers with the first words of the last user message, prefixed by a
      short digest of the whole request; with a JSON schema it returns a value of that shape.
    """

    name: str = "stand-in-chat"

    def open(self) -> "StandInChat":
        return self

    def complete(self, request: dict) -> str:
        messages = request.get("messages") or []
        payload = json.dumps(messages, ensure_ascii=False, sort_keys=True)
        digest = hashlib.md5(payload.encode("utf-8")).hexdigest()
        schema = request.get("response_schema")
        if schema:
            return json.dumps(_fake_value(schema, digest, request), ensure_ascii=False)
        user = next((m["content"] for m in reversed(messages) if m.get("role") == "user"), "") or ""
        found = _SUBJECT.match(user)
        subject = terms(found.group("subject") if found else user)
        for pattern in _CHOICE_PATTERNS:
            m = pattern.search(user)
            if m:
                labels = [x.strip().lower() for x in re.split(r",|\bor\b", m.group("labels")) if x.strip()]
                return _best_label(labels, subject)
        shown = list(dict.fromkeys(x.lower() for x in _EXAMPLE_LABEL.findall(user)))
        if shown:
            return _best_label(shown, subject)
        if "true or false" in user.lower():
            return "true" if set(subject) & set(LABEL_KEYWORDS["delivery"]) else "false"
        wanted = re.match(r"Translate the text into the language with code (\w+)", user)
        if wanted and found:
            return _translated(found.group("subject"), TRANSLATIONS.get(wanted.group(1).lower(), {}))
        if user.startswith("Correct the grammar") and found:
            return _tidy(found.group("subject"))
        words_wanted = re.search(r"in at most (\d+) words", user)
        if words_wanted and found:
            return " ".join(found.group("subject").split()[: int(words_wanted.group(1))])
        if "i do not know" in user.lower():
            return "I do not know."
        words = user.split()
        limit = max(1, int(request.get("max_tokens") or 256) - 2)
        return f"[{digest[:8]}] " + " ".join(words[:limit])


def _translated(text: str, known: dict[str, str]) -> str:
    """The text with known words replaced; a capital at the start of a word stays one."""
    def word(found: re.Match) -> str:
        new = known.get(found[0].lower(), found[0])
        return new[:1].upper() + new[1:] if found[0][:1].isupper() else new

    return TERM_RE.sub(word, text)


def _tidy(text: str) -> str:
    """Spacing and capitalisation rules: one space between words, capital sentence starts,
    a final full stop."""
    sentences = re.split(r"(?<=[.!?])\s+", " ".join(text.split()))
    fixed = " ".join(x[:1].upper() + x[1:] for x in sentences if x)
    return fixed if not fixed or fixed[-1] in ".!?" else fixed + "."


def _best_label(labels: list[str], subject: list[str]) -> str:
    counts = {t: subject.count(t) for t in set(subject)}
    best, best_score = labels[0], -1
    for label in labels:
        score = sum(counts.get(k, 0) for k in LABEL_KEYWORDS.get(label, [label]))
        if score > best_score:
            best, best_score = label, score
    return best


def _fake_value(schema, digest: str, request: dict):
    """A JSON value of the given simple schema, derived from a digest.

    ``schema`` is ``{"type": "array", "items": ..., "count": n, "start": i}`` or
    ``{"type": "object", "properties": {name: spec}}`` or a scalar spec. Three kinds of scalar come from
    the text in the request: ``label`` (the option whose keywords occur most), ``found`` (what a
    pattern finds) and ``opening`` (its first words). Other scalars are
    ``{"type": "string"|"integer"|"date", ...}``.
    """
    kind = schema.get("type")
    if kind == "array":
        n = int(schema.get("count", 3))
        start = int(schema.get("start", 1))
        return [
            _fake_value(schema["items"], hashlib.md5(f"{digest}:{i}".encode()).hexdigest(),
                        {**request, "_index": start + i})
            for i in range(n)
        ]
    if kind == "object":
        return {k: _fake_value(v, hashlib.md5(f"{digest}:{k}".encode()).hexdigest(), request)
                for k, v in schema["properties"].items()}
    value = int(digest[:12], 16)
    if kind == "sequence":
        return int(request.get("_index", 1))
    if kind in ("label", "found", "opening"):
        user = next((m["content"] for m in reversed(request["messages"]) if m.get("role") == "user"), "")
        about = _SUBJECT.match(user)
        text = about.group("subject") if about else user
        if kind == "label":  # options by the keywords that speak for them
            best = _best_label(list(schema["options"]), terms(text))
            return schema["options"][best]
        if kind == "found":
            hit = re.search(schema["pattern"], text)
            return hit.group(1) if hit else None
        return " ".join(text.split()[: schema.get("words", 12)])
    if kind == "integer":
        lo, hi = schema.get("min", 0), schema.get("max", 1000)
        return lo + value % (hi - lo + 1)
    if kind == "date":
        year = schema.get("year", 2022)
        return f"{year}-{1 + value % 12:02d}-{1 + (value // 12) % 28:02d}"
    if kind == "choice":
        options = schema["options"]
        return options[value % len(options)]
    words = schema.get("words") or ["good", "fine", "late", "fresh", "broken", "tasty"]
    n = schema.get("length", 6)
    return " ".join(words[(value >> (3 * i)) % len(words)] for i in range(n)).capitalize()


_CHAT_MODELS: dict[str, object] = {"stand-in-chat": StandInChat()}
DEFAULT_CHAT = "stand-in-chat"


def register_chat_model(name: str, backend) -> None:
    """Make a chat backend (``open()`` and ``complete(request) -> str``) known by name."""
    _CHAT_MODELS[name] = backend


def chat_models() -> dict[str, object]:
    """All chat backends known now, by name."""
    return dict(_CHAT_MODELS)


def get_chat_model(name: str):
    try:
        return _CHAT_MODELS[name]
    except KeyError:
        raise ValueError(f"unknown chat model {name!r}; known: {sorted(_CHAT_MODELS)}") from None


# --------------------------------------------------------------------------- pair scorers


@dataclass
class JaccardScorer:
    """Stand-in cross-encoder: Jaccard overlap of the term sets of query and passage."""

    name: str = "jaccard"

    def open(self) -> "JaccardScorer":
        return self

    def score(self, pairs: list[tuple[str | None, str | None]]) -> list[float]:
        out = []
        for q, p in pairs:
            a, b = set(terms(q)), set(terms(p))
            union = a | b
            out.append(len(a & b) / len(union) if union else 0.0)
        return out


# --------------------------------------------------------------------------- document extractors


class ExtractError(ValueError):
    """The bytes are not a readable document."""


@dataclass
class ContainerExtractor:
    """Reads the plain-text PDF container used by the test corpus.

    Layout: a first line starting ``%PDF-``; header lines up to the first empty line
    (``%%Title: ...``, ``%%Author: ...``); then the page texts separated by form feeds;
    then a final ``\\n%%EOF\\n``. Anything else is rejected with :class:`ExtractError`.
    """

    name: str = "container"

    def open(self) -> "ContainerExtractor":
        return self

    def extract(self, data: bytes) -> tuple[str, str, list[str]]:
        if data is None:
            raise ExtractError("no content")
        if not data.startswith(b"%PDF-"):
            raise ExtractError("not a PDF: missing %PDF- signature")
        if not data.endswith(b"\n%%EOF\n"):
            raise ExtractError("truncated: missing %%EOF trailer")
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError as exc:
            raise ExtractError(f"invalid UTF-8 at byte {exc.start}") from None
        content_end = len(text) - len("\n%%EOF\n")
        head_end = text.find("\n\n")
        if head_end < 0:
            header, body = text[:content_end].split("\n"), ""
        else:
            header, body = text[:head_end].split("\n"), text[head_end + 2 : content_end]
        title = next((ln[len("%%Title: "):] for ln in header if ln.startswith("%%Title: ")), "")
        author = next((ln[len("%%Author: "):] for ln in header if ln.startswith("%%Author: ")), "")
        pages = body.split("\f") if body else []
        return title, author, pages


def default_extractor():
    """The container reader; pass :class:`PypdfExtractor` for real PDF files."""
    return ContainerExtractor()


@dataclass
class PypdfExtractor:
    """Real PDF text extraction through ``pypdf`` (optional dependency)."""

    name: str = "pypdf"

    def open(self) -> "PypdfExtractor":
        return self

    def extract(self, data: bytes) -> tuple[str, str, list[str]]:
        import io

        import pypdf

        try:
            reader = pypdf.PdfReader(io.BytesIO(data))
            meta = reader.metadata or {}
            pages = [p.extract_text() or "" for p in reader.pages]
        except Exception as exc:  # pypdf raises many exception types for bad input
            raise ExtractError(str(exc)) from None
        return (meta.get("/Title") or "", meta.get("/Author") or "", pages)
