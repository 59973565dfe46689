"""Prompt templating and the library's built-in prompts."""

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from passagework.functions.sql_text import sql_literal, quote_identifier
from passagework.models.settings import Recordable


@dataclass(frozen=True)
class PromptTemplate(Recordable):
    """A template with named `{placeholders}`. Use `{{` and `}}` for literal braces.

    Rendering is a single concatenation, so values are inserted verbatim and never parsed as placeholders.
    A null value makes the whole prompt null.
    """

    text: str

    def __post_init__(self):
        for _, placeholder, format_spec, conversion in string.Formatter().parse(
            self.text
        ):
            if placeholder is not None and (
                not placeholder.isidentifier() or format_spec or conversion
            ):
                raise ValueError(f"Every slot must be a plain name: {self.text!r}")

    @property
    def parts(self) -> list[tuple[str, str | None]]:
        """Pairs of literal text and the placeholder that follows it, if any."""
        return [
            (literal, placeholder)
            for literal, placeholder, _, _ in string.Formatter().parse(self.text)
        ]

    @property
    def slots(self) -> list[str]:
        """The distinct placeholder names, in order of first appearance."""
        return list(
            dict.fromkeys(placeholder for _, placeholder in self.parts if placeholder)
        )

    def fill(self, /, **values: Column) -> Column:
        """Render the prompt as a column. Placeholders not in `values` default to the column of the same name."""
        fragments = []
        for literal, placeholder in self.parts:
            fragments.append(lit(literal))
            if placeholder:
                fragments.append(
                    (
                        values[placeholder]
                        if placeholder in values
                        else col(placeholder)
                    ).cast("string")
                )
        return concat(*fragments)

    def sql(self, /, **expressions: str) -> str:
        """Return the SQL equivalent of `fill`, for use in a SQL function body."""
        fragments = []
        for literal, placeholder in self.parts:
            fragments.append(sql_literal(literal))
            if placeholder:
                fragments.append(
                    f"string({expressions.get(placeholder) or quote_identifier(placeholder)})"
                )
        return f"concat({', '.join(fragments)})"


# Prompting styles for question answering.
REFUSAL = "Sorry - I don't have enough information to answer that."
QUESTION_STYLES = {
    "plain": PromptTemplate("{question}"),
    "step_by_step": PromptTemplate(
        "For the following question, answer the question, but walk through your line of reasoning step by step "
        "to arrive at the answer:\n\n{question}"
    ),
    "abstain": PromptTemplate(
        "For the following question, only respond if you have sufficient information to generate a confident "
        f"answer. If you cannot do so, then simply respond '{REFUSAL}'\n\nQuestion:\n{{question}}"
    ),
}
SUPPORT_ANSWER = PromptTemplate(
    'You are a support engineer tasked with answering questions.\nUser Question:" {question}"'
)

# Zero-shot and few-shot sentiment analysis.
ZERO_SHOT_SENTIMENT = PromptTemplate(
    "For each review, describe its sentiment:\n[Review]: {text}"
)
FEW_SHOT_SENTIMENT = PromptTemplate(
    "For each review, describe its sentiment:\n{examples}[Review]: {text}\n[Sentiment]:"
)
SENTIMENT_EXAMPLE = PromptTemplate('[Review]: "{text}"\n[Sentiment]: {label}\n###\n')

# Retrieval-augmented generation (RAG).
CONTEXT_ONLY = "Your answers should only use the context that is provided."
ANSWER_FROM_TAGGED_CONTEXT = PromptTemplate(
    "Use the following pieces of context to answer the question at the end:\n\n"
    "<context>\n{context}\n</context>\n\nQuestion: {question}\n\nAnswer:\n"
)
ANSWER_FROM_CONTEXT = PromptTemplate(
    "Use the following pieces of context to answer the question at the end:\n"
    "{context}\nQuestion: {question}\nAnswer:\n"
)
GRADE_ANSWER = PromptTemplate(
    "Grade the answer in the case below from 1 (worst) to 5 (best) for relevance to its question and for "
    'faithfulness to its context. Reply with JSON only: {{"relevance": <int>, "faithfulness": <int>}}\n\n{case}'
)

# Prompts for the built-in model functions. The input text always comes last.
CLASSIFY = PromptTemplate(
    "Classify the text as one of {labels}. Reply with the label only.\n\nText:\n{text}"
)
SENTIMENT = PromptTemplate(
    "Is the text positive, negative or neutral? Reply with one word.\n\nText:\n{text}"
)
EXTRACT = PromptTemplate(
    "Extract the first entity of each of the kinds {kinds}. Reply with a JSON object only, "
    "with the kinds as keys and null for those that are absent.\n\nText:\n{text}"
)
MASK_TOKEN = "[MASKED]"
MASK = PromptTemplate(
    f"Replace every entity of the kinds {{kinds}} by {MASK_TOKEN}. "
    "Reply with the text only, otherwise unchanged.\n\nText:\n{text}"
)
SUMMARIZE = PromptTemplate(
    "Summarise the text in at most {max_words} words.\n\nText:\n{text}"
)
FIX_GRAMMAR = PromptTemplate(
    "Correct the grammar of the text. Reply with the text only.\n\nText:\n{text}"
)
TRANSLATE = PromptTemplate(
    "Translate the text into the language {language}. Reply with the translation only.\n\nText:\n{text}"
)
PREDICATE = PromptTemplate(
    "Answer with true or false only: {question}\n\nText:\n{text}"
)
CLEAN_PAGE = PromptTemplate(
    "Keep only the core text of this page: drop chapter lists, page numbers, running titles and tables of "
    "figures. Reply with the remaining text, otherwise unchanged.\n\nText:\n{text}"
)

# Customer reviews.
ANNOTATE_REVIEW = PromptTemplate(
    "Read this customer review; unhappy customers get a follow-up. Reply with one JSON object only, holding "
    "product_name, entity_sentiment (POSITIVE, NEUTRAL or NEGATIVE), followup (Y or N) and followup_reason "
    "(the main reason, if a follow-up is due).\n\nReview:\n{review}"
)
ANNOTATE_ENTITIES = PromptTemplate(
    "List every product that this customer review mentions. Reply with a JSON array only, one object per "
    "product, holding product_name, mentions (how often it is named), sentiment (POSITIVE, NEUTRAL or "
    "NEGATIVE) and followup (Y or N).\n\nReview:\n{review}"
)
DRAFT_RESPONSE = PromptTemplate(
    "Our customer named {firstname} {lastname} who ordered {order_count} articles this year was unhappy about "
    "{product_name} specifically due to {followup_reason}. Provide an empathetic message I can send to my "
    "customer including the offer to have a call with the relevant product manager to leave feedback. "
    "I want to win back their favour and I do not want the customer to churn"
)

# Synthetic data generation.
_REVIEW_FIELDS = (
    "Reply with a JSON array only, one object per review, holding review_date (yyyy-mm-dd, in 2022), "
    "review_id (integer), customer_id (1 to 100) and review (text that names the product)."
)
SAMPLE_REVIEWS = PromptTemplate(
    "Invent {count} reviews of grocery products, mostly negative. " + _REVIEW_FIELDS
)
CUSTOMER_REVIEWS = PromptTemplate(
    "As customer {customer_id} of a grocery, write {count} reviews of 5 to 10 sentences, mostly negative, "
    "each naming a product. " + _REVIEW_FIELDS
)
SEEDED_REVIEWS = PromptTemplate(
    "Write {count} {satisfaction} reviews of the product below. "
    + _REVIEW_FIELDS
    + "\n\nCategory: {category}\nProduct: {product_name}"
)
SAMPLE_CUSTOMERS = PromptTemplate(
    "Make up {count} customers. Reply with a JSON array only, one object per customer, holding customer_id "
    "(counting from {first_id}), firstname, lastname and order_count (1 to 199)."
)
