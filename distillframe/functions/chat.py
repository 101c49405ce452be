"""Build and serialize chat messages, and extract completions from generated text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    instr,
    length,
    lit,
    struct,
    substr,
    transform,
    when,
)

from distillframe.functions.text import is_non_empty, trim

# Special tokens of the default chat format.
BOS = "<bos>"
START_OF_TURN = "<start_of_turn>"
END_OF_TURN = "<end_of_turn>"

_PROMPT_START = f"{BOS}{START_OF_TURN}user\n"
_ANSWER_START = f"{START_OF_TURN}model\n"
_TURN_END = f"{END_OF_TURN}\n"


@dataclass(frozen=True)
class ChatFormat:
    """The prefixes and suffixes that a model's chat template adds to a request and its answer."""

    before_request: str = _PROMPT_START
    after_request: str = _TURN_END
    before_answer: str = _ANSWER_START
    after_answer: str = _TURN_END


def messages(request: Column, answer: Column) -> Column:
    """Build an array with a `user` message, followed by a `model` message if the answer is non-empty."""
    user = struct(lit("user").alias("role"), request.alias("content"))
    model = struct(lit("model").alias("role"), answer.alias("content"))
    return when(is_non_empty(answer), array(user, model)).otherwise(array(user))


def turn(role: Column, content: Column) -> Column:
    """Wrap a trimmed message in turn markers, mapping the `assistant` role to `model`."""
    normalized_role = when(role == "assistant", "model").otherwise(role)
    return concat(
        lit(START_OF_TURN), normalized_role, lit("\n"), trim(content), lit(_TURN_END)
    )


def chat_text(message_list: Column, add_generation_prompt: bool = False) -> Column:
    """Serialize an array of structs with `role` and `content`."""
    turns = transform(
        message_list, lambda message: turn(message["role"], message["content"])
    )
    return concat(
        lit(BOS),
        array_join(turns, ""),
        lit(_ANSWER_START if add_generation_prompt else ""),
    )


def prompt_text(
    request: Column,
    add_generation_prompt: bool = False,
    chat: ChatFormat = ChatFormat(),
) -> Column:
    """Render a single user turn; `add_generation_prompt` also opens the model's turn."""
    generation_prompt = chat.before_answer if add_generation_prompt else ""
    return concat(
        lit(chat.before_request),
        trim(request),
        lit(chat.after_request + generation_prompt),
    )


def parse_prompt_text(prompt: str) -> tuple[str, bool]:
    """Recover the `prompt_text` arguments from a default-format prompt, for models with their own chat template."""
    request, _, generation_prompt = prompt.removeprefix(_PROMPT_START).rpartition(
        _TURN_END
    )
    return request, generation_prompt == _ANSWER_START


def exchange_text(
    request: Column, answer: Column, chat: ChatFormat = ChatFormat()
) -> Column:
    """Render a user turn followed by the model's answer."""
    return concat(
        prompt_text(request, True, chat), trim(answer), lit(chat.after_answer)
    )


def completion(generated_text: Column, prompt: Column) -> Column:
    """Strip the prompt from the generated text by its length in code points, and trim the rest.

    The stripped prefix is not compared with the prompt: a model that echoes its prompt through a
    tokenizer may alter characters in it.
    """
    return trim(substr(generated_text, length(prompt) + 1))


def echoed_prompt_length(text: Column) -> Column:
    """Return the length of the complete user turn at the start of the text, or 0 if there is none."""
    end = when(text.startswith(_PROMPT_START), instr(text, _TURN_END))
    return when(end > 0, end + len(_TURN_END) - 1).otherwise(0)
