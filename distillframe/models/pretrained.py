"""Run a pretrained large language model as a teacher or student using the `transformers` library."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import TaskContext

from distillframe.functions.chat import parse_prompt_text
from distillframe.models.base import ExecutorModel, GenerationConfig, Generator, Request


@dataclass(frozen=True)
class PretrainedModel(ExecutorModel):
    """Loads `name`, a model id or a directory readable by all executors, such as an external trainer's output.

    The executors need `torch` and `transformers`. The model runs on the GPU that Spark assigned to the task,
    falling back to the CPU, and uses its own chat template. Requests are processed one at a time,
    each with its own seed, so a completion does not depend on neighboring rows.
    """

    name: str
    tasks: int | None = None
    batch_size = 1

    def load(self) -> Generator:
        try:
            import transformers
        except ImportError as error:
            raise ImportError(
                "PretrainedModel needs distillframe[pretrained] on the executors"
            ) from error
        tokenizer = transformers.AutoTokenizer.from_pretrained(self.name)
        model = transformers.AutoModelForCausalLM.from_pretrained(
            self.name, torch_dtype="auto"
        ).to(_task_device())

        def generate_completion(request: Request, config: GenerationConfig) -> str:
            sampling = config.sampling
            content, add_generation_prompt = parse_prompt_text(request.prompt)
            inputs = tokenizer.apply_chat_template(
                [{"role": "user", "content": content}],
                add_generation_prompt=add_generation_prompt,
                return_dict=True,
                return_tensors="pt",
            ).to(model.device)
            transformers.set_seed(request.seed % 2**32)
            (output_ids,) = model.generate(
                **inputs,
                max_length=config.max_length,
                do_sample=sampling.do_sample,
                temperature=sampling.temperature,
                top_k=sampling.top_k,
                top_p=sampling.top_p,
            )
            return tokenizer.decode(
                output_ids[len(inputs["input_ids"][0]) :], skip_special_tokens=True
            )

        def generate(
            requests: Sequence[Request], config: GenerationConfig
        ) -> list[str]:
            return [
                request.prompt + generate_completion(request, config)
                for request in requests
            ]

        return generate


def _task_device() -> str:
    task_context = TaskContext.get()
    gpu = task_context.resources().get("gpu") if task_context else None
    return f"cuda:{gpu.addresses[0]}" if gpu else "cpu"
