"""Jobs over text corpora: document tables and books in a file store."""

from tallyword.operators.retrieval import PromptTemplate

ANSWER_TEMPLATE = PromptTemplate(
    instruction="Answer the question from the excerpts below and from nothing else.",
    question_heading="Question:",
    context_heading="Excerpts:",
    closing="Reply with one concise paragraph.",
)
