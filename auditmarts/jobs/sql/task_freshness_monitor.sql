-- uses: task_verdicts
SELECT name, latest_day, fresh FROM task_verdicts WHERE watched
