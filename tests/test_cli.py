from gridwatch.__main__ import jobs, main


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == len(jobs())
