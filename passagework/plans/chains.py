"""Serializable chains that transform a DataFrame of questions into a DataFrame of answers."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, coalesce, col, struct

from passagework.functions import prompts
from passagework.functions.ai import ai_query
from passagework.functions.prompts import PromptTemplate
from passagework.index.approximate import Effort
from passagework.index.corpus import Corpus
from passagework.index.vector_index import VectorIndex
from passagework.models.base import ChatModel, PairScorer
from passagework.models.lexical import TokenOverlapScorer
from passagework.models.settings import Recordable
from passagework.operators.ranking import collect_ordered
from passagework.operators.rerank import rerank


class Chain(Recordable, ABC):
    """Base class for transformations that add columns to a DataFrame and preserve every row."""

    @property
    @abstractmethod
    def inputs(self) -> list[str]:
        """The required input columns."""

    def run(self, df: DataFrame) -> DataFrame:
        """Apply the chain. Model calls are evaluated lazily, so materialize the result before reusing it."""
        if missing_cols := [name for name in self.inputs if name not in df.columns]:
            raise ValueError(f"The input lacks the columns {missing_cols}")
        return self._apply(df)

    @abstractmethod
    def _apply(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class PromptChain(Chain):
    """Fill a template's placeholders from the matching columns, and add `prompt` and the reply as `output`."""

    template: PromptTemplate
    model: ChatModel
    output: str = "response"
    endpoint: str | None = None
    temperature: float | None = None
    max_tokens: int | None = None

    @property
    def inputs(self) -> list[str]:
        return self.template.slots

    def _apply(self, df: DataFrame) -> DataFrame:
        options = {"temperature": self.temperature, "max_tokens": self.max_tokens}
        reply = ai_query(col("prompt"), self.model, self.endpoint, **options)
        return df.withColumn("prompt", self.template.fill()).withColumn(
            self.output, reply
        )


@dataclass(frozen=True)
class Retriever(Recordable):
    """Retrieve `fetch` candidates for each non-null `question`, rerank them and return the top `keep`.

    vector: the question embedding column; if unset, questions are embedded with the index's model.
    scope: a filter column in both questions and entries; a question matches only entries with the same value.
    """

    fetch: int = 10
    keep: int = 2
    vector: str | None = None
    scope: str | None = None
    scorer: PairScorer = TokenOverlapScorer()
    source_column: str = "pdf_name"
    text_column: str = "content"
    ties: tuple[str, ...] = ()
    effort: Effort | None = None

    def retrieve(
        self, corpus: Corpus, questions_df: DataFrame, question_id_col: str
    ) -> DataFrame:
        """Return reranked hits with the question ID, `rank`, the entry key and `file, text, search_rank, score, rerank_score`."""
        valid_questions_df = questions_df.where(col("question").isNotNull())
        hits_df = corpus.search(
            valid_questions_df,
            question_id_col,
            self.fetch,
            vector=self.vector,
            text=None if self.vector else "question",
            columns=(self.source_column, self.text_column),
            scope=(self.scope, array(self.scope)) if self.scope else None,
            ties=self.ties,
            effort=self.effort,
        )
        # Repartition by question before scoring so a frequently retrieved passage does not overload one task.
        hits_df = hits_df.withColumnRenamed("rank", "search_rank").repartition(
            question_id_col
        )
        candidates_df = hits_df.join(
            valid_questions_df.select(question_id_col, "question"), question_id_col
        )
        reranked_df = rerank(
            candidates_df,
            question_id_col,
            self.scorer,
            self.keep,
            ["search_rank"],
            passage=self.text_column,
        )
        passage_cols = col(self.source_column).alias("file"), col(
            self.text_column
        ).alias("text")
        return reranked_df.select(
            question_id_col,
            "rank",
            corpus.key,
            *passage_cols,
            "search_rank",
            "score",
            "rerank_score",
        )


@dataclass(frozen=True)
class AnswerChain(Chain):
    """Run retrieval-augmented generation over a stored index, adding `passage_ids, context, prompt, answer`.

    The retrieved texts fill the template's `{context}` placeholder. Questions with no hits are still sent
    to the model with an empty context; null questions skip the model call.
    """

    index: str
    model: ChatModel
    retriever: Retriever = Retriever()
    template: PromptTemplate = prompts.ANSWER_FROM_TAGGED_CONTEXT
    question_id: str = "query_id"
    separator: str = "\n\n"
    endpoint: str | None = None
    max_tokens: int = 300

    @property
    def inputs(self) -> list[str]:
        referenced_cols = [
            self.question_id,
            "question",
            self.retriever.vector,
            self.retriever.scope,
            *self.template.slots,
        ]
        return [
            name
            for name in dict.fromkeys(referenced_cols)
            if name not in (None, "context")
        ]

    def _apply(self, df: DataFrame) -> DataFrame:
        corpus = VectorIndex(df.sparkSession, self.index).corpus()
        document = struct(
            col("file").alias("source"), col("text").alias("page_content")
        )
        contexts_df = (
            self.retriever.retrieve(corpus, df, self.question_id)
            .groupBy(self.question_id)
            .agg(
                collect_ordered(col(corpus.key), "rank").alias("passage_ids"),
                collect_ordered(document, "rank").alias("context"),
            )
        )
        return (
            df.join(contexts_df, self.question_id, "left")
            .withColumns(
                {name: coalesce(name, array()) for name in ("passage_ids", "context")}
            )
            .withColumn(
                "prompt",
                self.template.fill(
                    context=array_join("context.page_content", self.separator)
                ),
            )
            .withColumn(
                "answer",
                ai_query(
                    col("prompt"), self.model, self.endpoint, max_tokens=self.max_tokens
                ),
            )
        )
